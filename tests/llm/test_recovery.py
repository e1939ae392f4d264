"""Results must be unchanged when recomputed after all shuffle output and cached blocks are lost."""

import pytest

from cinelake.llm import queries
from cinelake.llm.exact_dedup import find_exact_copies
from cinelake.llm.sharding import assign_slots, fit_shard_tree
from cinelake.llm.simhash import find_near_copies
from tests.llm.corpus import make_documents, documents, prose
from tests.support import assert_same_rows, collect_tuples


def place_in_shards(docs):
    return assign_slots(docs, fit_shard_tree(docs, ["source"], shards=2))


def lose_executor_data(spark):
    jsc = spark.sparkContext._jsc
    jsc.env().mapOutputTracker().removeOutputsOnExecutor("driver")
    for rdd_id in list(jsc.getPersistentRDDs()):
        jsc.env().blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "operator",
    [find_exact_copies, find_near_copies, queries.standard_mix, place_in_shards],
)
def test_row_numbering_operator_is_deterministic_after_executor_loss(spark, operator):
    texts = [prose(seed % 40, 30) for seed in range(60)]
    rows = [
        *make_documents(texts, source="web"),
        *make_documents(texts[:2], source="books") * 10,
    ]
    result_df = operator(documents(spark, rows))
    rows_before_loss = collect_tuples(result_df)
    lose_executor_data(spark)
    assert len(rows_before_loss) == len(rows)
    assert_same_rows(result_df, rows_before_loss)
