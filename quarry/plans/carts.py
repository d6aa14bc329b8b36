"""Shopping-cart analysis over ``cart_lines`` and ``products``: baskets, frequent product sets,
association rules and recommendations.

Product names are items exactly as stored: case and spacing variants are different items,
and two ids sharing a name give one item. Products 17 and 42 sit in about two thirds of all
carts; item sets are counted with partial sums in every task, so hot items do not concentrate the
work on one executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import same_name, tidy_text
from quarry.operators.baskets import association_rules, build_baskets, frequent_itemsets, recommendations
from quarry.session import unique_name
from quarry.sources import read_table
from quarry.sources.saved import SavedTable


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket per cart: the sorted set of distinct named products on its lines."""
    lines = read_table(spark, data_dir, "cart_lines")
    products = read_table(spark, data_dir, "products")
    return build_baskets(lines, products, "cart_id", "product_id", "product_name")


def cart_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets of distinct product names per cart, variants kept apart."""
    return baskets(spark, data_dir)


CART_BASKETS_SQL = """
select l.cart_id, list_sort(list(distinct p.product_name)) as products
from cart_lines l join products p on l.product_id = p.product_id
where p.product_name is not null group by l.cart_id
"""


def basket_items_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of each basket (empty or NULL baskets give none)."""
    return baskets(spark, data_dir).select("cart_id", F.explode("products").alias("product_name"))


BASKET_ITEMS_EXPLODE_SQL = """
select distinct l.cart_id, p.product_name
from cart_lines l join products p on l.product_id = p.product_id where p.product_name is not null
"""


def frequent_product_sets(spark: SparkSession, data_dir: str, min_support: float = 0.5) -> DataFrame:
    """Product sets found in at least ``min_support`` of the baskets, with their counts."""
    return frequent_itemsets(baskets(spark, data_dir), "products", min_support)


def product_association_rules(spark: SparkSession, data_dir: str, min_support: float = 0.5,
                              min_confidence: float = 0.5) -> DataFrame:
    """Rules from the frequent sets that reach ``min_confidence``."""
    b = baskets(spark, data_dir)
    return association_rules(frequent_itemsets(b, "products", min_support), b.count(), min_confidence)


def basket_recommendations(spark: SparkSession, data_dir: str, min_support: float = 0.5,
                           min_confidence: float = 0.5) -> DataFrame:
    """Per basket, the products the rules suggest that it does not hold yet."""
    rules = product_association_rules(spark, data_dir, min_support, min_confidence)
    return recommendations(rules, baskets(spark, data_dir), "cart_id", "products")


def product_name_clean(spark: SparkSession, data_dir: str, old: str = "  ", new: str = " ") -> DataFrame:
    """Tidy product names: replace ``old`` by ``new``, strip white space of any kind at both
    ends, then capitalise only the first character (all JVM string functions)."""
    products = read_table(spark, data_dir, "products")
    return products.select("product_id", "product_name", tidy_text("product_name", old, new).alias("clean_name"))


PRODUCT_NAME_CLEAN_SQL = r"""
with t as (select product_id, product_name,
                  regexp_replace(replace(product_name, '  ', ' '), '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$',
                                 '', 'g') as s
           from products)
select product_id, product_name, upper(substr(s, 1, 1)) || lower(substr(s, 2)) as clean_name from t
"""


def product_sales_ranking(spark: SparkSession, data_dir: str, refused: str | None = None) -> DataFrame:
    """Products merged by name (case and white space aside) and ranked by the carts that hold any of their ids.

    Ties share a rank. Cart lines without a listed product are saved as the table ``refused``. A cart counts once
    for a merged product: its lines are first reduced to pairs of cart and product, so a product that most carts hold is
    spread over the carts' tasks. Ranks come from the distinct numbers of carts, which are far fewer than products.
    """
    products = read_table(spark, data_dir, "products")
    named = F.struct(same_name("product_name").alias("name"), F.when(F.col("product_name").isNull(), F.col("product_id")).alias("id"))
    merged = products.groupBy(named.alias("key")).agg(
        F.min("product_id").alias("product_id"), F.min_by("product_name", "product_id").alias("product_name"),
        F.sort_array(F.collect_set("product_id")).alias("ids"))
    member = merged.select("product_id", F.explode("ids").alias("listed"))
    lines = read_table(spark, data_dir, "cart_lines").select("cart_id", F.col("product_id").alias("line_id"))
    listed = F.col("line_id") == F.col("listed")
    SavedTable(spark, refused or unique_name("unlisted_cart_lines")).append_missing(
        lines.join(member, listed, "left_anti").withColumnRenamed("line_id", "product_id"))

    held = lines.join(member, listed).select("cart_id", "product_id").distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("carts"))
    counted = merged.join(held, "product_id", "left").select(
        "product_id", "product_name", "ids", F.coalesce("carts", F.lit(0)).cast("long").alias("carts"))
    more = Window.orderBy(F.desc("carts")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counted.groupBy("carts").agg(F.count(F.lit(1)).alias("n")).select(
        "carts", (F.coalesce(F.sum("n").over(more), F.lit(0)) + 1).cast("int").alias("sales_rank"))
    return counted.join(ranks, "carts").select("product_id", "product_name", "ids", "carts", "sales_rank")


PRODUCT_SALES_RANKING_SQL = r"""
with p as (select *, coalesce(lower(regexp_replace(regexp_replace(product_name, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'),
                                                    '[\s\p{Z}\x{0B}\x{85}]+', ' ', 'g')), 'no name ' || chr(0) || product_id) as key from products),
m as (select key, min(product_id) as product_id, arg_min(coalesce(product_name, chr(0)), product_id) as name,
             list_sort(list(distinct product_id)) as ids from p group by key),
c as (select key, count(distinct cart_id) as carts from p join cart_lines using (product_id) group by key)
select product_id, nullif(name, chr(0)) as product_name, ids, coalesce(carts, 0) as carts,
       cast(rank() over (order by coalesce(carts, 0) desc) as integer) as sales_rank
from m left join c using (key)
"""


def _basket_mining_sql(min_support: float, min_confidence: float, select: str) -> str:
    """DuckDB statement of the basket-mining results: every subset of a basket built only from
    frequent items (any frequent set consists of frequent items), counted over the baskets;
    rules X -> y from pairs of frequent sets; recommendations from rules whose antecedent a
    basket holds."""
    return f"""
with recursive b as ({CART_BASKETS_SQL}),
n as (select count(*) as total from b),
e as (select cart_id, unnest(products) as item from b),
fi as (select item from e group by item having count(*) >= {min_support} * (select total from n)),
fe as (select e.cart_id, e.item from e join fi using (item)),
s(cart_id, items, last) as (
  select cart_id, [item], item from fe
  union all
  select s.cart_id, list_append(s.items, fe.item), fe.item from s join fe on s.cart_id = fe.cart_id and fe.item > s.last),
f as (select items, count(*) as freq from s group by items having count(*) >= {min_support} * (select total from n)),
r as (select list_filter(f.items, lambda x: x != y.item) as antecedent, [y.item] as consequent,
             f.freq * 1.0 / a.freq as confidence,
             (f.freq * 1.0 / a.freq) / (c.freq * 1.0 / (select total from n)) as lift,
             f.freq * 1.0 / (select total from n) as support
      from f, (select unnest(items) as item, items as parent from f) y
      join f a on a.items = list_filter(y.parent, lambda x: x != y.item)
      join f c on c.items = [y.item]
      where f.items = y.parent and len(f.items) >= 2 and f.freq * 1.0 / a.freq >= {min_confidence}),
hits as (select b.cart_id, r.consequent[1] as item from b join r on list_has_all(b.products, r.antecedent)
         where not list_contains(b.products, r.consequent[1]))
{select}
"""


def basket_mining_sql(min_support: float = 0.5, min_confidence: float = 0.5) -> dict[str, str]:
    """The three basket-mining statements for the given thresholds."""
    return {
        "frequent_product_sets": _basket_mining_sql(min_support, min_confidence, "select items, freq from f"),
        "product_association_rules": _basket_mining_sql(
            min_support, min_confidence, "select antecedent, consequent, confidence, lift, support from r"),
        "basket_recommendations": _basket_mining_sql(min_support, min_confidence, """
select b.cart_id, b.products,
       coalesce(list_sort(list(distinct h.item) filter (where h.item is not null)), []::varchar[]) as prediction
from b left join hits h on b.cart_id = h.cart_id group by b.cart_id, b.products"""),
    }


FREQUENT_PRODUCT_SETS_SQL = basket_mining_sql()["frequent_product_sets"]
PRODUCT_ASSOCIATION_RULES_SQL = basket_mining_sql()["product_association_rules"]
BASKET_RECOMMENDATIONS_SQL = basket_mining_sql()["basket_recommendations"]
