"""Table schemas shared by readers, writers and jobs."""

from pyspark.sql import types as T

# The nine fields of one recipe, in the order the archive dumps them.
RECIPE_FIELDS = [
    "cookTime",
    "datePublished",
    "description",
    "image",
    "ingredients",
    "name",
    "prepTime",
    "recipeYield",
    "url",
]

# The eight fields a change event may carry (all but the url, which keys the event).
PAYLOAD_FIELDS = [f for f in RECIPE_FIELDS if f != "url"]

RAW_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RECIPE_FIELDS])

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("cookTime", T.IntegerType(), True),
        T.StructField("datePublished", T.DateType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("image", T.StringType(), True),
        T.StructField("ingredients", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("prepTime", T.IntegerType(), True),
        T.StructField("recipeYield", T.StringType(), True),
        T.StructField("url", T.StringType(), True),
    ]
)

PAYLOAD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in PAYLOAD_FIELDS])

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("change_type", T.StringType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("arrival_date", T.DateType(), True),
        T.StructField("payload", PAYLOAD_SCHEMA, True),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("difficulty", T.StringType(), True),
        T.StructField("avg_total_cooking_time", T.DoubleType(), True),
    ]
)
