"""Market basket analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import affinity, baskets, sales
from tillhouse.queries.sales import SALES_LINE_ITEMS_SQL, staged_receipts

_BASKET_CTES = f"""
members as materialized (select distinct document_id, item_id from ({SALES_LINE_ITEMS_SQL}) where is_return = 0),
total as (select count(distinct document_id) as n from members),
holders as (select item_id, count(*) as n from members group by all),
pairs as (
    select a.item_id as item_a, b.item_id as item_b, of_a.n as n_a, of_b.n as n_b, count(*) as basket_count
    from members a
    join members b on a.document_id = b.document_id and a.item_id < b.item_id
    join holders of_a on of_a.item_id = a.item_id
    join holders of_b on of_b.item_id = b.item_id
    group by all
    having count(*) >= 5
)
"""

BASKET_ITEM_PAIRS_SQL = f"""
with {_BASKET_CTES}
select item_a, item_b, basket_count, basket_count / n_a as confidence_a_to_b, basket_count / n_b as confidence_b_to_a,
       basket_count * (select n from total) / (n_a * n_b) as lift
from pairs
"""


def basket_item_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return item pairs that co-occur in at least five baskets, with confidence and lift."""
    return affinity.item_pairs(_load_baskets(spark, sf_dir))


FREQUENT_ITEM_SETS_SQL = f"""
with recursive {_BASKET_CTES},
occurrences as (
    select document_id, [item_id] as items from members
    union all
    select document_id, list_append(items, item_id) as grown
    from occurrences join members using (document_id)
    where item_id > items[-1]
    qualify count(*) over (partition by grown) >= (select greatest(10, n / 2000) from total)
)
select array_to_string(items, ',') as item_ids, len(items)::int as set_size, count(*) as basket_count,
       count(*) / (select n from total) as support
from occurrences
where len(items) >= 2
group by items
"""


def frequent_item_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all frequent itemsets of two or more items."""
    return affinity.frequent_sets(_load_baskets(spark, sf_dir))


PRODUCT_AFFINITY_GROUPS_SQL = f"""
with recursive {_BASKET_CTES},
links as materialized (
    select unnest([item_a, item_b]) as item_id, unnest([item_b, item_a]) as other
    from pairs
    where 20 * basket_count >= n_a + n_b - basket_count
),
reachable as (
    select distinct item_id, item_id as other from links
    union
    select reachable.item_id, links.other from reachable join links on links.item_id = reachable.other
)
select item_id, min(other) as group_id, count(*) as group_size,
       (select count(*) from links where links.item_id = reachable.item_id) as link_count
from reachable
group by item_id
"""


def product_affinity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group items into connected components of the co-purchase graph, for shelf placement and ordering."""
    return affinity.affinity_groups(_load_baskets(spark, sf_dir))


def _load_baskets(spark: SparkSession, sf_dir: str) -> baskets.Baskets:
    documents_df, lines_df, payments_df = staged_receipts(spark, sf_dir)
    return baskets.build_baskets(
        sales.paid_receipts(documents_df, payments_df), lines_df
    )
