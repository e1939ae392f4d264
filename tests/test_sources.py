import bz2
import csv
import gzip
import json

import pytest
from pyspark.sql import functions as F

from cinelake.plans import collection, imports, landing
from cinelake.plans.documents import flatten_metadata, parse_documents, to_documents
from cinelake.plans.events import NEW_DATA, to_messages
from cinelake.sources import lakes
from cinelake.sources.csv_files import daily_csv_folder, scan_csv, sink_csv
from cinelake.sources.stores import ParquetStore
from cinelake.sources.topics import FolderTopics, parse_kafka_records, to_kafka_records
from cinelake.sources.whole_files import read_whole_files
from tests.support import (
    assert_same_rows,
    day,
    make_dataframe,
    make_timestamp,
    measure_scanned_rows,
    collect_tuples,
)

EDGE_CASE_TEXTS = [
    "a\r\nb",
    "a\rb",
    "a\nb",
    " -",
    "x ",
    '"',
    '""',
    "\\",
    'a\\"',
    "#x",
    "a,b",
    "é😀",
]


def crawl(spark, crawl_day, num_rows):
    time_fields = {
        "time_craw": make_timestamp(seconds=1.5),
        "crawl_date": day(crawl_day),
    }
    rows = [
        {
            "id": n,
            "name": EDGE_CASE_TEXTS[n % 12],
            "page": n // 7,
            "page_index": n % 7,
            **time_fields,
        }
        for n in range(num_rows)
    ]
    return make_dataframe(spark, "crawl_rows", rows)


def uploads(spark, *files):
    rows = [
        (n, day(d), 1, name, make_timestamp(d, seconds=n), body)
        for n, d, name, body in files
    ]
    return make_dataframe(spark, "lake_files", rows)


def read_csv_files(folder):
    for path in folder.rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            yield list(csv.reader(file))


def test_csv_preserves_special_characters_for_spark_and_stdlib_readers(spark, tmp_path):
    rows = [(text, text) for text in EDGE_CASE_TEXTS]
    sink_csv(
        make_dataframe(spark, "a string, b string", [*rows, (None, "")]),
        f"{tmp_path}/out",
    )
    assert_same_rows(scan_csv(spark, f"{tmp_path}/out"), [*rows, (None, None)])
    written_rows = [
        tuple(line) for lines in read_csv_files(tmp_path) for line in lines[1:]
    ]
    assert_same_rows(written_rows, [*rows, ("", "")])


def test_scan_csv_handles_crlf_line_endings(spark, tmp_path):
    rows = [(1, 'two\n"lines"'), (2, "last")]
    with (tmp_path / "crawl.csv").open("w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([("id", "text"), *rows])
    assert_same_rows(
        scan_csv(spark, f"{tmp_path}/crawl.csv", "id int, text string"), rows
    )


def test_sink_csv_overwrites_only_previous_exports(spark, tmp_path):
    for num_rows in (3, 2):
        sink_csv(spark.range(num_rows), f"{tmp_path}/export")
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            sink_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"
    assert scan_csv(spark, f"{tmp_path}/export").count() == 2


def test_rerun_overwrites_target_partitions_even_without_new_rows(spark, tmp_path):
    crawl_df = crawl(spark, 0, 3).union(crawl(spark, 1, 3)).union(crawl(spark, 2, 3))
    crawls = daily_csv_folder(spark, str(tmp_path), crawl_df.schema, "crawl_date")
    crawls.replace(crawl_df)
    crawls.replace(crawl(spark, 1, 1), [day(1), day(2)])
    assert_same_rows(
        crawls.read().groupBy("crawl_date").count(), [(day(0), 3), (day(1), 1)]
    )


def test_converts_crawl_csv_to_nested_documents_in_batches_of_twenty(spark, tmp_path):
    crawl_df = crawl(spark, 0, 41)
    sink_csv(crawl_df.drop("crawl_date"), f"{tmp_path}/csv")
    lake = lakes.DocumentLake(spark, f"{tmp_path}/lake")
    landing.convert_csv_to_json_batches(spark, f"{tmp_path}/csv", lake, day(0))

    actual = collect_tuples(
        flatten_metadata(lake.documents()), "record_no", "batch", "name", "time_craw"
    )
    expected = [
        (n + 1, n // 20 + 1, EDGE_CASE_TEXTS[n % 12], make_timestamp(seconds=1))
        for n in range(41)
    ]
    assert_same_rows(actual, expected)
    assert collect_tuples(lake.batch(day(0), 3), "id") == [(40,)]
    (body,) = lake.files().filter("file_name = 'movie_9.json'").select("body").first()
    metadata = json.loads(body)["metadata"]
    assert metadata == {"page": 1, "index": 1, "time_craw": "2025-03-09 00:00:01"}


def test_conversion_scans_each_row_once(spark, tmp_path):
    csv_dir = f"{tmp_path}/csv"
    lake = lakes.DocumentLake(spark, f"{tmp_path}/lake")
    landing.write_crawl_csv(crawl(spark, 0, 300).union(crawl(spark, 1, 200)), csv_dir)
    _, header_rows_scanned = measure_scanned_rows(
        spark, lambda: landing.read_crawl_csv(spark, csv_dir)
    )
    _, rows_scanned = measure_scanned_rows(
        spark, lambda: landing.convert_csv_to_json_batches(spark, csv_dir, lake)
    )
    assert rows_scanned - header_rows_scanned == lake.documents().count() == 500


def test_conversion_keeps_duplicate_and_blank_rows_and_clears_partition_on_empty_input(
    spark, tmp_path
):
    csv_dir = f"{tmp_path}/csv"
    lake = lakes.DocumentLake(spark, f"{tmp_path}/lake")
    duplicate_row = {"id": 7, "name": "N/A", "page": 1, "page_index": 1}
    numbered_rows = [(1, None, None), (2, 7, None), (3, 7, None)]
    for rows, expected in [
        ([duplicate_row, {}, duplicate_row], numbered_rows),
        ([], []),
    ]:
        sink_csv(make_dataframe(spark, "crawl_rows", rows).drop("crawl_date"), csv_dir)
        landing.convert_csv_to_json_batches(spark, csv_dir, lake, day(0))
        assert_same_rows(lake.documents().select("record_no", "id", "name"), expected)


def test_overwrite_with_smaller_crawl_removes_stale_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lakes, "BATCHES_PER_FOLDER", 1)
    lake = lakes.DocumentLake(spark, str(tmp_path))
    lake.write(to_documents(crawl(spark, 0, 41).union(crawl(spark, 1, 21))))
    lake.write(to_documents(crawl(spark, 0, 2)))
    assert_same_rows(
        lake.files().groupBy("load_date").count(), [(day(0), 2), (day(1), 21)]
    )


def test_folder_lake_reads_only_documents_for_requested_date(spark, tmp_path):
    # The second file is intentionally truncated.
    contents = {
        "2025-03-09/batch_1/movie_1.json": json.dumps(
            {"id": 1, "name": float("nan")}, indent=4
        ),
        "2025-03-09/batch_12/movie_2.json": '{\n "id": 2,',
        "2025-03-09/batch_1/convert.log": "done",
        "2025-03-10/batch_1/movie_1.json": '{"id": 3}',
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    lake = lakes.FolderLake(spark, str(tmp_path))
    assert lake.days() == [day(0), day(1)]
    actual = collect_tuples(
        parse_documents(lake.files([day(0)])), "load_date", "batch", "corrupt", "name"
    )
    assert_same_rows(actual, [(day(0), 1, False, "NaN"), (day(0), 12, True, None)])
    assert lake.files([day(5)]).isEmpty()


def test_landing_upserts_by_file_name_and_keeps_previous_snapshots(spark, tmp_path):
    lake = lakes.PackedLake(spark, f"{tmp_path}/lake")
    archive_dir = f"{tmp_path}/archive"
    initial_df = uploads(
        spark, (1, 0, "a.json", "old"), (2, 0, "b.json", "b"), (3, 1, "a.json", "c")
    )
    landing.land_and_archive(initial_df, lake, archive_dir)
    for _ in range(2):
        archived_df = landing.land_and_archive(
            uploads(spark, (4, 0, "a.json", "new")), lake, archive_dir
        )
    assert_same_rows(collect_tuples(lake.files(), "body"), [("new",), ("b",), ("c",)])
    assert_same_rows(
        collect_tuples(archived_df, "body", "snapshot", "landed"),
        [
            ("old", "json_data_20250309000002", False),
            ("b", "json_data_20250309000002", True),
            ("c", "json_data_20250310000003", True),
            ("new", "json_data_20250309000004", True),
        ],
    )


def test_compaction_clears_quarantine_only_for_repaired_partition(spark, tmp_path):
    # Both files are intentionally truncated.
    corrupt_df = uploads(spark, (1, 0, "a.json", "{"), (2, 1, "a.json", "["))
    landing.compact_lake(corrupt_df, str(tmp_path))
    landing.compact_lake(uploads(spark, (3, 0, "a.json", '{"id": 5}')), str(tmp_path))
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/quarantine"), "body") == [
        ("[",)
    ]
    documents_df = spark.read.parquet(f"{tmp_path}/documents")
    assert collect_tuples(documents_df, "id", "batch", "file_name") == [
        ("5", 1, "a.json")
    ]


def test_preprocessing_casts_columns_and_adds_units_to_headers(spark, tmp_path):
    movie = (
        " Alpha",
        "2024",
        "['A', 'B']",
        " -",
        "1h 36m",
        "77",
        "Released",
        "N/A",
        "$1,500",
        "-",
    )
    raw_df = make_dataframe(spark, "notebook_movies", [movie, movie, {"genre": "['']"}])
    collection.save_collection(raw_df, f"{tmp_path}/in")
    processed_df = collection.preprocess_for_analysis(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    expected_row = (
        " Alpha",
        "2024",
        "A, B",
        None,
        1.6,
        77.0,
        "Released",
        None,
        1500.0,
        None,
    )
    assert_same_rows(processed_df, [expected_row, expected_row, (None,) * 10])
    assert {",".join(lines[0]) for lines in read_csv_files(tmp_path / "out")} == {
        "Name,Released year,Genre,Director,Runtime (h),Score,Status,Language,Budget ($),Revenue ($)"
    }


def test_messages_round_trip_through_kafka_records(spark):
    messages_df = to_messages(
        make_dataframe(spark, "ts timestamp_ntz", [(make_timestamp(hours=2),)]),
        NEW_DATA,
        "ts",
    )
    kafka_metadata = {
        "partition": F.lit(0),
        "offset": F.lit(7),
        "timestamp": F.current_timestamp(),
    }
    received = parse_kafka_records(
        to_kafka_records(messages_df).withColumns(kafka_metadata)
    ).first()
    assert (received["topic"], received["msg_key"]) == (
        "new_data",
        "new_data_20250309020000",
    )
    assert json.loads(received["msg_value"]) == {
        "status": "new_data",
        "timestamp": "2025-03-09 02:00:00",
        "source": "etl_process",
    }


def test_failed_send_raises_and_delivers_no_messages(spark, tmp_path):
    topics = FolderTopics(spark, str(tmp_path))
    failing_timestamp = F.when(F.col("id") < 5, F.lit("2025-03-09")).otherwise(
        F.raise_error("lost")
    )
    with pytest.raises(Exception, match="lost"):
        topics.send(to_messages(spark.range(6), NEW_DATA, failing_timestamp))
    assert topics.read().isEmpty()


def test_scan_csv_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "a [1].csv").write_text("\ufeffBudget,Revenue\n1,2\n", encoding="utf-8")
    (tmp_path / "b 100%.csv").write_text('note,REVENUE,"Cost"\r\nx,4,3\r\n')
    df = scan_csv(spark, str(tmp_path), "budget int, revenue int", {"cost": "budget"})
    assert_same_rows(df, [(1, 2), (3, 4)])
    with pytest.raises(ValueError, match="b 100%.csv lacks the columns budget"):
        scan_csv(spark, str(tmp_path), "budget int, revenue int")


@pytest.mark.parametrize(
    "header", ["colour,size", "name,NAME", "Released year,release_year"]
)
def test_import_reports_file_with_invalid_header(spark, tmp_path, header):
    (tmp_path / "in/deep").mkdir(parents=True)
    (tmp_path / "in/good.csv").write_text("Name,score\nAlpha,N/A\n,\n")
    store = ParquetStore(spark, f"{tmp_path}/store")
    imports.import_csv_sources(store, f"{tmp_path}/in")
    (tmp_path / "in/deep/bad.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(ValueError, match="deep/bad.csv"):
        imports.import_csv_sources(store, f"{tmp_path}/in")
    imported_df = store.read(imports.IMPORTED_TABLE).select("id", "name", "score")
    assert_same_rows(imported_df, [(None, "Alpha", None), (None, None, None)])


def test_import_scans_each_row_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text("id,name\n" + "1,Alpha\n" * 300)
    (tmp_path / "in/b.csv").write_text("Name,Score\n" + ",\n" * 200)
    store = ParquetStore(spark, f"{tmp_path}/store")
    imported_df, rows_scanned = measure_scanned_rows(
        spark, lambda: imports.import_csv_sources(store, f"{tmp_path}/in")
    )
    assert_same_rows(
        imported_df.select("id", "name"), [(1, "Alpha")] * 300 + [(None, None)] * 200
    )
    assert rows_scanned == 500


def test_header_detection_handles_compressed_padded_and_empty_files(spark, tmp_path):
    # Synthetic test data: the header of latin.csv is intentionally invalid UTF-8.
    contents = {
        "packed.csv.gz": gzip.compress(b"id,name\n1,a\n"),
        "packed.csv.bz2": bz2.compress(b"name,id\nb,2\n"),
        "padded.csv": b"\n" * 5000 + b"name,id\nc,3\n",
        "marked.csv": b"\xef\xbb\xbf\nid,name\n4,d\n",
        "returns.csv": b"name,id\re,5\r",
        "wide+é.csv": ("x" + "é" * 5000 + ",id,name\n,6,f\n").encode(),
        "latin.csv": b"ann\xe9e,id,name\n,7,g\n",
        "header only.csv": b"id,name",
        "blank.csv": b"\r\n\n",
        "empty.csv": b"",
        "empty.csv.gz": b"",
        "_hidden.csv": b"colour\nred\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    assert_same_rows(
        scan_csv(spark, str(tmp_path), "id int, name string"), enumerate("abcdefg", 1)
    )


def test_read_staged_folder_includes_empty_hidden_and_unbatched_files(spark, tmp_path):
    contents = {
        (1, "a b+c%.json"): "{}",
        (1, "empty.json"): "",
        (1, "_hidden.json"): '{"id": 1}',
        (2, ".dot.json"): "{}",
        (lakes.UNBATCHED, "stray.json"): "{}",
        (lakes.UNBATCHED, "_old/stray.json"): "[]",
    }
    for (batch, name), body in contents.items():
        path = tmp_path / "my files" / (name if batch < 0 else f"batch_{batch}/{name}")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
    staged_df = lakes.read_staged_folder(spark, f"{tmp_path}/my files", day(0))
    expected = [(day(0), *key, body) for key, body in contents.items()]
    assert_same_rows(
        staged_df.select("load_date", "batch", "file_name", "body"), expected
    )


@pytest.mark.parametrize("mounted", [True, False])
def test_hidden_files_are_read_on_executors(spark, tmp_path, monkeypatch, mounted):
    names = ["plain", "_temporary/0/a [1]{b}+%.json", "_temporary/.deep", "_hidden"]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(f"é\r\n{name}".encode())
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.staged.link./in", tmp_path.as_uri()
    )
    fs_prefix, root = ("", tmp_path) if mounted else ("viewfs://staged", "/in")
    monkeypatch.delattr("cinelake.sources.files.read_file")
    files_df = read_whole_files(spark, [f"{fs_prefix}{root}"]).select("path", "body")
    assert_same_rows(files_df, [(f"{root}/{name}", f"é\r\n{name}") for name in names])
