"""Searching for a whole table of texts at once.

Matching every text against every row would take the product of both tables.  So the rows are indexed by their short
character sequences (grams): each text is looked up under one gram that all its matches must hold, the rarest it has, and
only the rows found there are compared with the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopline.functions.text import LOWER, UPPER

GRAM = 3


def _grams(text: Column, size: Column) -> Column:
    """All character sequences of `size` in `text`, the empty one for size 0."""
    starts = F.sequence(F.lit(1), F.length(text) - size + 1)
    return F.when(size == 0, F.array(F.lit(""))).when(F.length(text) >= size, F.transform(starts, lambda i: text.substr(i, size)))


def match_texts(texts: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Each distinct `search_text` of `texts` with the rows whose `column` contains it.

    `%` and `_` in a text are wildcards and A-Z equal a-z, as in single searches.  Null texts and null values match nothing.
    Texts with three literal characters in a row are found through the index.  Shorter ones use shorter grams, and only texts
    of wildcards alone are compared with all rows; nearly all rows are their result.
    """
    folded = F.translate("search_text", UPPER, LOWER)
    texts = texts.select("search_text").where(F.col("search_text").isNotNull()).distinct()
    texts = texts.withColumn("_runs", F.split(folded, "[%_]"))
    texts = texts.withColumn("_size", F.least(F.lit(GRAM), F.array_max(F.transform("_runs", F.length))))
    long_runs = F.filter("_runs", lambda run: F.length(run) >= F.col("_size"))
    grams = F.flatten(F.transform(long_runs, lambda run: _grams(run, F.col("_size"))))
    wanted = texts.select("search_text", "_size", F.explode(F.array_distinct(grams)).alias("_gram"))

    # At most four sizes exist; rows are cut only into those that some text needs.
    sizes = [row["_size"] for row in texts.select("_size").distinct().collect()]
    if not sizes:
        return texts.select("search_text").join(rows, F.lit(False))
    value = F.translate(column, UPPER, LOWER)
    held = F.array_distinct(F.concat(*[F.coalesce(_grams(value, F.lit(size)), F.array().cast("array<string>")) for size in sizes]))
    index = rows.where(F.col(column).isNotNull()).withColumn("_gram", F.explode(held))

    frequency = index.groupBy("_gram").agg(F.count(F.lit(1)).alias("_rows"))
    rarest = wanted.join(frequency, "_gram").groupBy("search_text").agg(F.min(F.struct("_rows", "_gram"))["_gram"].alias("_gram"))
    pattern = F.concat(F.lit("%"), F.replace(folded, F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    return index.join(rarest, "_gram").where(F.like(value, pattern)).select("search_text", *rows.columns)


def match_phones(t: dict[str, DataFrame], texts: DataFrame) -> DataFrame:
    """For each search text, the customers whose stored phone contains it, typed Member or NonMember."""
    members = t["loyalty_member"].select("customer_id", F.lit(True).alias("_member")).distinct()
    customers = t["shopper"].join(members, "customer_id", "left").select(
        "customer_id", "phone_number", F.when(F.col("_member"), "Member").otherwise("NonMember").alias("customer_type"))
    return match_texts(texts, customers, "phone_number")


def last_digits(phones: DataFrame, column: str, count: int = 4) -> DataFrame:
    """The last `count` characters of each phone, as customers give them at the till; shorter phones give none."""
    phone = F.trim(F.col(column))
    return phones.where(F.length(phone) >= count).select(F.substring(phone, -count, count).alias("search_text")).distinct()


MATCH_PARTIAL_PHONES_SQL = """
WITH texts AS (
  SELECT DISTINCT right(trim(phone, ' '), 4) AS search_text FROM checkout_request WHERE length(trim(phone, ' ')) >= 4)
SELECT search_text, customer_id, phone_number,
       CASE WHEN customer_id IN (SELECT customer_id FROM loyalty_member WHERE customer_id IS NOT NULL)
            THEN 'Member' ELSE 'NonMember' END AS customer_type
FROM texts JOIN shopper
  ON translate(phone_number, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
     LIKE '%' || translate(search_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%'
"""
