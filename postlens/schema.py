"""Column lists and schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

# Fields of one CSV export record, all text as read.
EXPORT_FIELDS = ["id", "link", "content", "date", "retweets", "favorites", "mentions", "hashtags", "geo"]

EXPORT_RECORDS = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("row_no", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in EXPORT_FIELDS]
)

POST_COLUMNS = [
    "id", "link", "content", "date", "retweets", "favorites", "mentions", "hashtags", "geo", "raw_payload",
]

POSTS = T.StructType(
    [
        T.StructField("id", T.StringType(), False),
        T.StructField("link", T.StringType(), False),
        T.StructField("content", T.StringType(), False),
        T.StructField("date", T.TimestampType(), False),
        T.StructField("retweets", T.IntegerType()),
        T.StructField("favorites", T.IntegerType()),
        T.StructField("mentions", T.ArrayType(T.StringType())),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("geo", T.StringType()),
        T.StructField("raw_payload", T.StringType(), False),
    ]
)

VECTOR_COLUMNS = ["post_id", "embedding_model", "embedded_text", "embedding", "created_at"]

POST_VECTORS = T.StructType(
    [
        T.StructField("post_id", T.StringType()),
        T.StructField("embedding_model", T.StringType()),
        T.StructField("embedded_text", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# Filter fields shared by lookup and search requests.
FILTER_FIELDS = ["date_from", "date_to", "mentions_contains", "hashtags_contains", "min_retweets", "min_favorites"]

# The output shape of a post in lookup results.
LOOKUP_ROW_COLUMNS = [
    "id", "link", "content", "date", "retweets", "favorites", "engagement", "mentions", "hashtags", "geo",
]

# The output shape of a search hit.
HIT_COLUMNS = ["id", "link", "content", "date", "retweets", "favorites", "similarity"]

ACTIVE_MODEL = "all-MiniLM-L6-v2"
ACTIVE_DIMENSION = 384
