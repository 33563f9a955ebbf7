"""DuckDB SQL pieces used to state query results independently.

These build the SQL check constants that sit beside the queries; the
library itself never runs them.
"""

from __future__ import annotations


def pieces(text: str) -> str:
    """``key=value`` pieces of an attribute text (one trailing ``;`` dropped)."""
    return (f"list_filter(string_split(CASE WHEN suffix({text}, ';') THEN "
            f"left({text}, length({text}) - 1) ELSE {text} END, ';'), "
            f"lambda x: strpos(x, '=') > 0)")


def attribute(text: str, key: str) -> str:
    """Trimmed value of the last piece whose trimmed, lower-cased key is ``key``."""
    last = f"list_filter({pieces(text)}, lambda x: lower(trim(split_part(x, '=', 1))) = '{key}')[-1]"
    return f"trim(substr({last}, strpos({last}, '=') + 1))"


def product_key(text: str) -> str:
    """Lower-cased ``category|brand|flavor|size``, null without category, brand or size."""
    c, b, f, s = (attribute(text, k) for k in ("category", "brand", "flavor", "size"))
    return (f"CASE WHEN {c} IS NOT NULL AND {b} IS NOT NULL AND {s} IS NOT NULL "
            f"THEN lower(concat_ws('|', {c}, {b}, coalesce({f}, ''), {s})) END")


def frequent_itemsets(basket_items: str, min_count: str, group: str | None = None,
                      min_size: int = 2) -> str:
    """Recursive SQL for frequent itemsets.

    ``basket_items`` yields distinct ``g, basket_id, item`` (``g`` only with
    ``group``); ``min_count`` is a SQL expression (it may use ``g``'s
    per-group table ``t(g, min_count)`` when grouped, else a scalar).
    """
    if group is None:
        return f"""
WITH RECURSIVE bi AS ({basket_items}),
t AS (SELECT {min_count} AS min_count),
occ(basket_id, itemset, last_item, n, support) AS (
  SELECT basket_id, [item], item, 1, count(*) OVER (PARTITION BY item) FROM bi
  UNION ALL
  SELECT o.basket_id, list_append(o.itemset, b.item), b.item, o.n + 1,
         count(*) OVER (PARTITION BY list_append(o.itemset, b.item))
  FROM occ o JOIN bi b ON b.basket_id = o.basket_id AND b.item > o.last_item
  WHERE o.support >= (SELECT min_count FROM t)
)
SELECT DISTINCT itemset, CAST(n AS INTEGER) AS size, CAST(support AS BIGINT) AS support
FROM occ, t WHERE n >= {min_size} AND support >= min_count
"""
    return f"""
WITH RECURSIVE bi AS ({basket_items}),
occ(g, basket_id, itemset, last_item, n, support) AS (
  SELECT g, basket_id, [item], item, 1, count(*) OVER (PARTITION BY g, item) FROM bi
  UNION ALL
  SELECT o.g, o.basket_id, list_append(o.itemset, b.item), b.item, o.n + 1,
         count(*) OVER (PARTITION BY o.g, list_append(o.itemset, b.item))
  FROM occ o JOIN bi b ON b.g = o.g AND b.basket_id = o.basket_id AND b.item > o.last_item
  WHERE o.support >= {min_count}
)
SELECT DISTINCT g AS {group}, itemset, CAST(n AS INTEGER) AS size,
       CAST(support AS BIGINT) AS support
FROM occ WHERE n >= {min_size} AND support >= {min_count}
"""
