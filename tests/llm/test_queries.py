from pyspark.sql import functions as F

from cinelake.llm import queries
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_documents, prose
from tests.support import write_table


def test_single_row_group_with_many_splits_is_repartitioned_across_all_cores(
    spark, tmp_path
):
    write_table(
        tmp_path / "documents.parquet",
        DOCUMENTS_SCHEMA,
        make_documents(map(prose, range(1000))),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    partition_ids_df = queries.read_documents(session, str(tmp_path)).select(
        F.spark_partition_id()
    )
    assert partition_ids_df.distinct().count() == spark.sparkContext.defaultParallelism
