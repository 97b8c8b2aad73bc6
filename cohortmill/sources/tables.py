"""The donor record schema and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

DONOR_ID = "donor_id"
UPDATE_ID = "update_id"

# The 42 columns of a donor record that the study uses, in table order.
STUDY_COLUMNS = tuple("""
    income timelag minramnt hit avggift cardprom pvastate domain_code malevet localgov stategov
    fedgov homeownr wealth2 gender major veterans pepstrfl eth7 eth10 eth11 afc1 afc2 afc3 afc4
    afc5 afc6 vc1 vc2 vc3 vc4 numprm12 pcowners lastgift mdmaud_r mdmaud_f mdmaud_a mdmaud
    lastdate numprom maxadate dob
    """.split())
CODES = tuple(
    "pvastate domain_code homeownr gender major veterans pepstrfl pcowners mdmaud_r mdmaud_f mdmaud_a mdmaud".split()
)
DATE_TEXTS = ("lastdate", "maxadate", "dob")
MEASURES = tuple(name for name in STUDY_COLUMNS if name not in CODES + DATE_TEXTS)

RECORD_SCHEMA = ", ".join(
    f"{name} {'double' if name in MEASURES else 'string'}" for name in STUDY_COLUMNS
)
LINE_SCHEMA = "line_id bigint, file_name string, line_text string"
UPDATE_SCHEMA = f"update_id bigint, donor_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, {RECORD_SCHEMA}"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table with all its rows in the first micro-batch. The file source needs a glob to read a single file."""
    schema = read_table(spark, data_dir, name).schema
    return spark.readStream.schema(schema).parquet(table_path(data_dir, f"{{{name}}}"))
