"""From predictions to written prices: clamp, bound by band, one price per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.scalars import bound_to_band, clamp

ROW_KEY = ["product_id", "order_id", "promotion_id"]


def clamp_predictions(scored: DataFrame, min_price: float = 0.0, max_price: float = 1000.0,
                      in_col: str = "prediction", out_col: str = "clamped") -> DataFrame:
    """Clamp every prediction to the global price range (no rounding)."""
    return scored.withColumn(out_col, clamp(in_col, min_price, max_price))


def bound_prices(clamped: DataFrame, in_col: str = "clamped", out_col: str = "price") -> DataFrame:
    """Bound each clamped prediction by its row's promotion band."""
    return clamped.withColumn(out_col, bound_to_band(in_col, "highest_price", "lowest_price"))


def one_price_per_product(bounded: DataFrame, price_col: str = "price") -> DataFrame:
    """The price written per product: the lowest non-NULL bounded price of its rows.

    ``min`` skips NULLs; the filter runs on the aggregate so it never gets pushed
    into (and duplicates) the scoring expressions below it.
    """
    return (bounded.groupBy("product_id")
            .agg(F.min(price_col).alias("new_price"))
            .where(F.col("new_price").isNotNull()))


def band_outcome(p: str = "clamped", h: str = "highest_price", lo: str = "lowest_price"):
    """Where a clamped prediction falls relative to its band."""
    pc, hc, lc = F.col(p), F.col(h), F.col(lo)
    return (F.when(pc.isNull(), "no_prediction")
            .when(hc.isNull() & lc.isNull(), "no_band")
            .when(hc.isNotNull() & (pc > hc), "above")
            .when(lc.isNotNull() & (pc < lc), "below")
            .otherwise("inside"))


def band_outcome_counts(clamped: DataFrame) -> DataFrame:
    """Rows and distinct products per band outcome."""
    return (clamped.withColumn("outcome", band_outcome())
            .groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("product_id").alias("products")))


def apply_price_updates(products: DataFrame, prices: DataFrame) -> DataFrame:
    """The product table with new current prices for priced ids; never adds a row.

    ``applied`` marks rows whose price was written. Ids without a catalogue row are
    ignored; unpriced products keep their current price, NULL included.
    """
    priced = prices.select("product_id", F.col("new_price").alias("_new"))
    return (products.join(priced, "product_id", "left")
            .select("product_id", "user_id", "initial_price", "cost_price",
                    F.coalesce(F.col("_new"), F.col("current_price")).alias("current_price"),
                    F.col("_new").isNotNull().alias("applied")))


def price_changes(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Old and new price of each priced catalogue product, with the change."""
    old = products.select("product_id", "user_id", F.col("current_price").alias("old_price"))
    change = F.col("new_price") - F.col("old_price")
    return (prices.join(old, "product_id", "inner")
            .select("product_id", "user_id", "old_price", "new_price",
                    change.alias("change"),
                    F.try_divide(change, F.col("old_price")).alias("change_pct"),
                    F.when(change > 0, "up").when(change < 0, "down")
                    .when(change == 0, "same").alias("direction")))


def below_cost(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Priced products whose new price is under their unit cost, with the shortfall."""
    costs = products.select("product_id", "user_id", "cost_price")
    return (prices.join(costs, "product_id", "inner")
            .where(F.col("new_price") < F.col("cost_price"))
            .select("product_id", "user_id", "cost_price", "new_price",
                    (F.col("cost_price") - F.col("new_price")).alias("shortfall")))


MARKDOWN_CLASSES = 1000


def within_markdown_budget(prices: DataFrame, share: float = 0.2) -> DataFrame:
    """Trim the deepest markdowns of each vendor whose markdowns exceed ``share`` of its old prices.

    ``prices`` has product_id, user_id, old_price and new_price. A vendor over its budget
    gets one ``markdown_limit``: no product is marked down by more than that share of its
    old price, and the markdowns then add up to the budget. Products without a vendor or a
    positive old price keep their price and don't count.

    The markdowns cut to a share c add up to the least of M + c * O over all places to part
    the vendor's products by depth, M being the markdowns of the shallower ones and O the
    old prices of the others. So the limit is the greatest (budget - M) / O. Running sums
    go by class of depth first, so that a vendor with very many products is spread out.
    """
    old, new = F.col("old_price"), F.col("new_price")
    counted = F.col("user_id").isNotNull() & (old > 0) & ~F.isnan(old)
    markdown = F.when(counted, F.greatest(old - new, F.lit(0.0)))
    budgets = (prices.where(counted).groupBy("user_id").agg((F.sum(old) * share).alias("budget"), F.sum(markdown).alias("markdowns"))
               .where("markdowns > budget").select("user_id", "budget"))
    depths = (prices.where(counted & (old > new)).groupBy("user_id", (markdown / old).alias("depth"))
              .agg(F.sum(markdown).alias("m"), F.sum(old).alias("o")).join(budgets, "user_id")
              .withColumn("class", F.floor(F.col("depth") * MARKDOWN_CLASSES)))
    by_class = Window.partitionBy("user_id").orderBy("class")
    classes = depths.groupBy("user_id", "class").agg(F.sum("m").alias("m"), F.sum("o").alias("o"))
    sums = classes.select("user_id", "class", (F.sum("m").over(by_class) - F.col("m")).alias("shallower"),
                          F.sum("o").over(by_class.rowsBetween(0, Window.unboundedFollowing)).alias("deeper"))
    within = Window.partitionBy("user_id", "class").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    before = [F.coalesce(F.sum(c).over(within), F.lit(0.0)) for c in ("m", "o")]
    limits = (depths.withColumns({"m_before": before[0], "o_before": before[1]}).join(sums, ["user_id", "class"])
              .groupBy("user_id").agg(F.max((F.col("budget") - F.col("shallower") - F.col("m_before"))
                                            / (F.col("deeper") - F.col("o_before"))).alias("markdown_limit")))
    limit = F.when(counted, F.col("markdown_limit"))
    return (prices.join(limits, "user_id", "left").withColumn("markdown_limit", limit)
            .select("product_id", "user_id", "old_price",
                    F.when(markdown > limit * old, old - limit * old).otherwise(new).alias("new_price"), "markdown_limit"))
