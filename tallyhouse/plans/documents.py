"""Nested JSON documents queried in place: staff profiles and social posts.

Each document column is parsed once into a VARIANT; typed views read paths from it
and arrays are flattened with `posexplode`, which keeps the element position.
Exact repeats of a document are removed with a `distinct` on the raw text, which
Spark folds map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import documents as J
from tallyhouse.session import read_table

STAFF_LANGUAGE_SLOTS = 3


def distinct_documents(docs: DataFrame, column: str = "doc") -> DataFrame:
    """One row per distinct document text, parsed into `v`."""
    return docs.select(column).distinct().select(J.parse(F.col(column)).alias("v"))


def staff_view(docs: DataFrame) -> DataFrame:
    """Typed staff view: person fields, job fields and array sizes."""
    v = F.col("v")
    return distinct_documents(docs).select(
        J.get(v, "$.id", "bigint").alias("id"),
        J.get(v, "$.first_name").alias("first_name"),
        J.get(v, "$.last_name").alias("last_name"),
        J.get(v, "$.gender").alias("gender"),
        J.get(v, "$.city").alias("city"),
        J.get(v, "$.job.title").alias("job_title"),
        J.get_integer(v, "$.job.salary").alias("salary"),
        J.array_length(v, "$.prev_company").alias("n_prev_companies"),
        J.array_length(v, "$.spoken_languages").alias("n_languages"),
    )


def staff_languages(docs: DataFrame) -> DataFrame:
    """One row per staff member and element of `spoken_languages`."""
    v = F.col("v")
    people = distinct_documents(docs).select(
        J.get(v, "$.id", "bigint").alias("id"), J.get(v, "$.first_name").alias("first_name"),
        J.get(v, "$.last_name").alias("last_name"), J.array_at(v, "$.spoken_languages").alias("langs"))
    flat = people.select("id", "first_name", "last_name",
                         F.posexplode("langs").alias("language_index", "lang"))
    return flat.select("id", "first_name", "last_name", F.col("language_index").cast("int"),
                       J.get(F.col("lang"), "$.language").alias("language"),
                       J.get(F.col("lang"), "$.level").alias("level"))


def staff_language_slots(docs: DataFrame, slots: int = STAFF_LANGUAGE_SLOTS) -> DataFrame:
    """Exactly `slots` rows per staff member: language and level of each slot, NULL when empty."""
    v = F.col("v")
    cells = F.array(*[
        F.struct(F.lit(i).alias("slot"),
                 J.get(v, f"$.spoken_languages[{i}].language").alias("language"),
                 J.get(v, f"$.spoken_languages[{i}].level").alias("level"))
        for i in range(slots)
    ])
    return distinct_documents(docs).select(J.get(v, "$.id", "bigint").alias("id"), F.explode(cells).alias("c")) \
        .select("id", "c.slot", "c.language", "c.level")


def post_time(text: F.Column) -> F.Column:
    """UTC wall time from text like 'Wed Feb 05 10:11:12 +0000 2025' (the offset is applied); null if unreadable."""
    parts = F.split(text, " ")
    local = F.try_to_timestamp(
        F.concat_ws(" ", F.try_element_at(parts, F.lit(6)), F.try_element_at(parts, F.lit(2)), F.try_element_at(parts, F.lit(3)), F.try_element_at(parts, F.lit(4))),
        F.lit("yyyy MMM dd HH:mm:ss")).cast("timestamp_ntz")
    offset = F.try_element_at(parts, F.lit(5))
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = sign * (F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(offset, 4, 2).try_cast("int"))
    return local - F.make_dt_interval(F.lit(0), F.lit(0), minutes)


def post_hashtags(posts: DataFrame) -> DataFrame:
    """One row per post and hashtag occurrence, with its position and exact text."""
    parsed = posts.select(J.parse(F.col("doc")).alias("v"))
    v = F.col("v")
    tags = parsed.select(
        J.get(v, "$.user.id", "bigint").alias("user_id"),
        J.get(v, "$.id", "bigint").alias("post_id"),
        post_time(J.get(v, "$.created_at")).alias("created_at"),
        F.posexplode(J.array_at(v, "$.entities.hashtags")).alias("hashtag_index", "tag"),
    )
    return tags.select("user_id", "post_id", "created_at", F.col("hashtag_index").cast("int"),
                       J.get(F.col("tag"), "$.text").alias("hashtag"))


# ---------------------------------------------------------------- queries

def staff_profile_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff_view(read_table(spark, tables_dir, "staff_profiles"))


def staff_languages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff_languages(read_table(spark, tables_dir, "staff_profiles"))


def staff_language_slots_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff_language_slots(read_table(spark, tables_dir, "staff_profiles"))


def post_hashtags_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_hashtags(read_table(spark, tables_dir, "social_posts"))


# ---------------------------------------------------------------- the same results in SQL (DuckDB)

STAFF_VIEW_SQL = r"""
WITH d AS (SELECT DISTINCT doc FROM staff_profiles)
SELECT try_cast(json_extract_string(doc, '$.id') AS BIGINT) AS id,
       json_extract_string(doc, '$.first_name') AS first_name,
       json_extract_string(doc, '$.last_name') AS last_name,
       json_extract_string(doc, '$.gender') AS gender,
       json_extract_string(doc, '$.city') AS city,
       json_extract_string(doc, '$.job.title') AS job_title,
       CASE WHEN regexp_matches(json_extract_string(doc, '$.job.salary'), '^-?[0-9]+$')
            THEN try_cast(json_extract_string(doc, '$.job.salary') AS BIGINT) END AS salary,
       CASE WHEN json_type(doc, '$.prev_company') = 'ARRAY'
            THEN json_array_length(doc, '$.prev_company')::INTEGER END AS n_prev_companies,
       CASE WHEN json_type(doc, '$.spoken_languages') = 'ARRAY'
            THEN json_array_length(doc, '$.spoken_languages')::INTEGER END AS n_languages
FROM d"""

STAFF_LANGUAGES_SQL = r"""
WITH d AS (SELECT DISTINCT doc FROM staff_profiles WHERE json_type(doc, '$.spoken_languages') = 'ARRAY'),
e AS (SELECT doc, unnest(range(0, json_array_length(doc, '$.spoken_languages')::BIGINT)) AS i FROM d)
SELECT try_cast(json_extract_string(doc, '$.id') AS BIGINT) AS id,
       json_extract_string(doc, '$.first_name') AS first_name,
       json_extract_string(doc, '$.last_name') AS last_name,
       i::INTEGER AS language_index,
       json_extract_string(doc, '$.spoken_languages[' || i || '].language') AS language,
       json_extract_string(doc, '$.spoken_languages[' || i || '].level') AS level
FROM e"""

STAFF_LANGUAGE_SLOTS_SQL = r"""
WITH d AS (SELECT DISTINCT doc FROM staff_profiles)
SELECT try_cast(json_extract_string(doc, '$.id') AS BIGINT) AS id, slot::INTEGER AS slot,
       json_extract_string(doc, '$.spoken_languages[' || slot || '].language') AS language,
       json_extract_string(doc, '$.spoken_languages[' || slot || '].level') AS level
FROM d, range(3) AS t(slot)"""

POST_HASHTAGS_SQL = r"""
WITH p AS (SELECT doc FROM social_posts WHERE json_type(doc, '$.entities.hashtags') = 'ARRAY'),
e AS (SELECT doc, unnest(range(0, json_array_length(doc, '$.entities.hashtags')::BIGINT)) AS i FROM p)
SELECT try_cast(json_extract_string(doc, '$.user.id') AS BIGINT) AS user_id,
       try_cast(json_extract_string(doc, '$.id') AS BIGINT) AS post_id,
       timezone('UTC', strptime(substr(json_extract_string(doc, '$.created_at'), 5), '%b %d %H:%M:%S %z %Y'))
           AS created_at,
       i::INTEGER AS hashtag_index,
       json_extract_string(doc, '$.entities.hashtags[' || i || '].text') AS hashtag
FROM e"""
