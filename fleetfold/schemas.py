"""Declared schemas of the landed installation tables.

Batch readers take the schema stored in Parquet; streaming readers and JDBC landing need it
declared. Names and types follow the application's own tables (``is_adminisrator`` is the
application's spelling).
"""

from pyspark.sql import types as T

K = "installation_id"

ACTIVITY_LOG = T.StructType([
    T.StructField("installation_id", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("action_id", T.LongType()),
])

USERS = T.StructType([
    T.StructField("installation_id", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("organization_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("language_id", T.LongType()),
    T.StructField("creation_date", T.TimestampNTZType()),
    T.StructField("is_adminisrator", T.IntegerType()),
    T.StructField("active", T.IntegerType()),
    T.StructField("create_research_group", T.IntegerType()),
    T.StructField("varieties", T.IntegerType()),
])

INSTALLATIONS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("max_ual", T.LongType()),
    T.StructField("connect", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("port", T.StringType()),
    T.StructField("database", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("ssh_host", T.StringType()),
    T.StructField("ssh_port", T.StringType()),
    T.StructField("ssh_user", T.StringType()),
    T.StructField("ssh_password", T.StringType()),
])

# Column order of a copied activity row, as the consolidated log stores it.
COPIED_COLUMNS = ["id", "user_id", "date", "action_id", "installation_id"]
