"""Test the contract shared by both table store implementations."""

import pytest
from cinelake.sources.stores import ParquetStore
from tests.support import assert_same_rows, make_dataframe, write_table

GENRES = [(1, "Drama"), (1, "Drama"), (2**53 + 1, " é😀\n"), (3, None)]


@pytest.fixture
def genres(spark):
    return make_dataframe(spark, "movie_genres", GENRES)


def test_task_output_from_aborted_append_is_not_committed(spark, genres, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    store.create("movie_genres", genres.schema)
    for orphaned_dir in ("_temporary/0/task_0", "_draft_0"):
        path = tmp_path / "movie_genres/blue" / orphaned_dir / "part-0.parquet"
        write_table(path, "movie_genres", GENRES)
    store.append("movie_genres", genres)
    assert_same_rows(store.read("movie_genres"), GENRES)


def test_rollback_does_not_rewrite_files_from_other_appends(spark, tmp_path):
    def make_genres_df(*movie_ids):
        return make_dataframe(
            spark, "movie_genres", [(movie_id, "A") for movie_id in movie_ids]
        ).coalesce(1)

    store = ParquetStore(spark, str(tmp_path))
    store.replace("movie_genres", make_genres_df(1))
    store.append("movie_genres", make_genres_df(2))
    existing_files = set(store.read("movie_genres").inputFiles())
    store.append("movie_genres", make_genres_df(3, 4, 5))
    for movie_id in (3, 4, 4):
        store.take_back("movie_genres", make_genres_df(movie_id).select("movie_id"))
    assert existing_files < set(store.read("movie_genres").inputFiles())
    store.take_back("movie_genres", make_genres_df(1).select("movie_id"))
    assert_same_rows(store.read("movie_genres"), [(2, "A"), (5, "A")])
