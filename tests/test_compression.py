import pyarrow.parquet as pq

from tests.shuffles import transactions
from tests.support import list_partition_files, stored
from txnlake.operators.cleaning import clean
from txnlake.plans.layout import partition_by_day
from txnlake.session import temporary_settings


def test_compressed_row_is_smaller_than_uncompressed_id(spark, at):
    input_path = stored(clean(transactions(spark, range(5000))), at("given"))
    partition_by_day(spark, input_path, at("silver"))
    assert (
        0
        < sum(file.stat().st_size for file in list_partition_files(at("silver")))
        < 5000 * 50
    )


def test_uses_session_compression_codec(spark, at):
    input_path = stored(clean(transactions(spark, [1])), at("given"))
    with temporary_settings(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        partition_by_day(spark, input_path, at("silver"))
    [file] = list_partition_files(at("silver"))
    assert pq.read_metadata(file).row_group(0).column(0).compression == "GZIP"
