"""Products that are often bought together, and the rules that follow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopline.session import dealt, stored


def basket_names(sale_detail: DataFrame, product: DataFrame) -> DataFrame:
    """One row per sale with a line of a known product: its distinct product names in `items`."""
    lines = dealt(sale_detail.select("sale_id", "barcode_number"), "sale_id", "barcode_number").distinct()
    names = lines.join(product.select("barcode_number", "product_name"), "barcode_number")
    return names.groupBy("sale_id").agg(F.collect_set("product_name").alias("items"))


def _grown(held: DataFrame) -> DataFrame:
    """Each set with one more name of the same basket, and the names after that one in `rest`; sets without any are left out."""
    return held.select("known", "rest", F.posexplode("rest").alias("at", "n")).where(F.col("at") + 1 < F.size("rest")).select(
        F.concat("known", F.array("n")).alias("known"), F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"))


def frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """All sets of names that at least `least` baskets hold: items (sorted) and freq.

    Sets grow by one name at a time, in sorted order.  A basket is carried along once for each frequent set in it, with
    the later names that still make a frequent set, so only the counts of sets are shuffled.  Frequent names are
    numbered; there are at most as many as `least` goes into all names of the baskets.
    """
    frequent = F.col("freq") >= least
    lines = baskets.select("sale_id", F.explode("items").alias("name"))
    single = stored(lines.groupBy("name").agg(F.count("*").alias("freq")).where(frequent), "frequent-names")
    names = single.agg(F.array_sort(F.collect_list("name")).alias("names"))  # one row
    numbered = lines.join(names.select(F.posexplode("names").alias("n", "name")), "name")
    own = numbered.groupBy("sale_id").agg(F.array_sort(F.collect_list("n")).alias("rest")).where(F.size("rest") > 1)
    held = _grown(stored(own.select(F.array().cast("array<int>").alias("known"), "rest"), "held-sets"))
    found = []
    while True:
        more = held.select("known", F.explode("rest").alias("n")).groupBy("known", "n").agg(F.count("*").alias("freq"))
        more = stored(more.where(frequent), "frequent-sets")
        if more.isEmpty():
            break
        found.append(more.select(F.concat("known", F.array("n")).alias("set"), "freq"))
        following = more.groupBy("known").agg(F.collect_list("n").alias("next"))
        held = stored(_grown(held.join(following, "known").select(
            "known", F.array_intersect("rest", "next").alias("rest"))), "held-sets")
    sets = single.select(F.array("name").alias("items"), "freq")
    for larger in found:
        sets = sets.union(larger.crossJoin(F.broadcast(names)).select(
            F.transform("set", lambda n: F.col("names")[n]).alias("items"), "freq"))
    return sets


def basket_rules(t: dict[str, DataFrame], per_mille: int = 1) -> DataFrame:
    """Rules between products that at least `per_mille` thousandths of all baskets hold together.

    A basket is the set of product names on a receipt, compared exactly.  Every frequent set of two or more names, of any
    size, gives one rule for each of its names: antecedent (the other names, sorted), consequent, basket_count (baskets
    with the whole set), confidence (their share of the baskets with the antecedent) and lift (confidence over the share of
    all baskets with the consequent).
    """
    baskets = stored(basket_names(t["sale_detail"], t["product"]), "baskets")
    total = baskets.count()
    sets = stored(frequent_sets(baskets, -(-total * per_mille // 1000)), "frequent-sets")

    rules = sets.where(F.size("items") > 1).select(
        "items", F.col("freq").alias("basket_count"), F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    before = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("antecedent_count"))
    after = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("consequent_count"))
    count = lambda column: F.col(column).cast("double")
    return (rules.join(before, "antecedent").join(after, "consequent")
            .select("antecedent", "consequent", "basket_count",
                    (count("basket_count") / count("antecedent_count")).alias("confidence"),
                    (count("basket_count") * total / (count("antecedent_count") * count("consequent_count"))).alias("lift")))
