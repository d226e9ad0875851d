"""Declared schemas of the raw inputs and of the tables the jobs exchange.

Every read names its schema, so no job pays for type inference and a file
whose types drift fails loudly instead of shifting values.
"""

from __future__ import annotations

from pyspark.sql import types as T

POSTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("community", T.StringType()),
        T.StructField("link_flair_text", T.StringType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("is_self", T.BooleanType()),
        T.StructField("over_18", T.BooleanType()),
        T.StructField("url", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("gildings", T.StringType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("created", T.LongType()),
    ]
)

AWARDING = T.StructType(
    [T.StructField("award", T.StringType()), T.StructField("count", T.IntegerType())]
)

COMMENTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("community", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("is_submitter", T.BooleanType()),
        T.StructField("stickied", T.BooleanType()),
        T.StructField("distinguished", T.StringType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("edited", T.LongType()),
        T.StructField("treatment_tags", T.ArrayType(T.StringType())),
        T.StructField("all_awardings", T.ArrayType(AWARDING)),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("created", T.LongType()),
    ]
)

CASE_REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("state", T.StringType()),
        T.StructField("fips", T.IntegerType()),
        T.StructField("cases", T.LongType()),
        T.StructField("deaths", T.LongType()),
    ]
)

ENTITY_TERMS_SCHEMA = T.StructType(
    [T.StructField("idx", T.IntegerType()), T.StructField("entity", T.StringType())]
)

REGION_POPULATION_SCHEMA = T.StructType(
    [T.StructField("state", T.StringType()), T.StructField("population", T.LongType())]
)

TABLE_SCHEMAS = {
    "posts": POSTS_SCHEMA,
    "comments": COMMENTS_SCHEMA,
    "case_reports": CASE_REPORTS_SCHEMA,
    "entity_terms": ENTITY_TERMS_SCHEMA,
    "region_population": REGION_POPULATION_SCHEMA,
}

# The eight columns of the clean message table, in their output order.
MESSAGE_COLUMNS = [
    "author",
    "created_utc",
    "id",
    "link_flair_text",
    "num_comments",
    "selftext",
    "community",
    "title",
]

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("author", T.StringType()),
        T.StructField("created_utc", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("link_flair_text", T.StringType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("community", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

# Columns a post or a comment must carry to survive cleaning, in the order
# validation reports them.
POST_REQUIRED = list(MESSAGE_COLUMNS)
COMMENT_REQUIRED = ["author", "body", "created_utc", "id", "community"]

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("idx", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("posts", T.LongType()),
        T.StructField("comments", T.LongType()),
        T.StructField("posts_comments", T.LongType()),
        T.StructField("cases", T.LongType()),
        T.StructField("deaths", T.LongType()),
    ]
)

MEASURES = ["posts", "comments", "posts_comments", "cases", "deaths"]
MENTION_MEASURES = ["posts", "comments", "posts_comments"]
METRIC_MEASURES = ["cases", "deaths"]
