"""City shares and the city remark of an area-product group.

The remark lists a group's two largest city shares and, when more cities
contributed, the remainder under the label "other" (``其他``), e.g.
``A:33.3%,B:33.3%,其他:33.4%``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label of the remainder item in a city remark ("other").
OTHER_LABEL = "其他"
# Label under which clicks from a city without a name are counted.
UNKNOWN_CITY = "unknown"


def share(count: Column, total: Column) -> Column:
    """Percentage with one decimal: floor(count / total * 1000 + 0.5) / 10, in doubles."""
    return F.floor(count / total * F.lit(1000.0) + F.lit(0.5)) / F.lit(10.0)


def one_decimal(x: Column) -> Column:
    return F.format_string("%.1f", x)


def city_label(city_name: str | Column = "city_name") -> Column:
    c = F.col(city_name) if isinstance(city_name, str) else city_name
    return F.coalesce(c, F.lit(UNKNOWN_CITY))


def remark_from_counts(cities: Column, other_label: str = OTHER_LABEL, keep: int = 2) -> Column:
    """City remark from ``array<struct<name: string, clicks: bigint>>``, one item per city.

    Cities are ranked by their rounded share, descending, then name ascending;
    the first ``keep`` are printed and the rest folded into the remainder,
    which is 100 minus the printed shares, rounded again to one decimal.
    """
    total = F.aggregate(cities, F.lit(0).cast("bigint"), lambda acc, x: acc + x["clicks"])
    ranked = F.array_sort(
        F.transform(
            cities,
            lambda x: F.struct(
                (-share(x["clicks"], total)).alias("neg_share"), x["name"].alias("name")
            ),
        )
    )
    kept = F.slice(ranked, 1, keep)
    items = F.transform(
        kept, lambda x: F.concat(x["name"], F.lit(":"), one_decimal(-x["neg_share"]), F.lit("%"))
    )
    rest_raw = F.aggregate(kept, F.lit(100.0), lambda acc, x: acc + x["neg_share"])
    rest = F.floor(rest_raw * F.lit(10.0) + F.lit(0.5)) / F.lit(10.0)
    rest_item = F.concat(F.lit(other_label + ":"), one_decimal(rest), F.lit("%"))
    return F.when(
        F.size(cities) > F.lit(keep), F.array_join(F.concat(items, F.array(rest_item)), ",")
    ).otherwise(F.array_join(items, ","))


# The same remark as a SQL function over the per-city counts of one group,
# so SQL text can call city_remark(collect_list(named_struct(...))).
CITY_REMARK_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION city_remark(cities ARRAY<STRUCT<name: STRING, clicks: BIGINT>>)
RETURNS STRING
RETURN
  CASE WHEN size(cities) > 2 THEN
    array_join(concat(
      transform(slice(array_sort(transform(cities, x -> named_struct(
          'neg_share', -(floor(x.clicks / aggregate(cities, 0L, (a, y) -> a + y.clicks) * 1000D + 0.5D) / 10D),
          'name', x.name))), 1, 2),
        s -> concat(s.name, ':', format_string('%.1f', -s.neg_share), '%')),
      array(concat('{OTHER_LABEL}:', format_string('%.1f',
        floor(aggregate(slice(array_sort(transform(cities, x -> named_struct(
          'neg_share', -(floor(x.clicks / aggregate(cities, 0L, (a, y) -> a + y.clicks) * 1000D + 0.5D) / 10D),
          'name', x.name))), 1, 2), 100D, (a, s) -> a + s.neg_share) * 10D + 0.5D) / 10D), '%'))), ',')
  ELSE
    array_join(
      transform(slice(array_sort(transform(cities, x -> named_struct(
          'neg_share', -(floor(x.clicks / aggregate(cities, 0L, (a, y) -> a + y.clicks) * 1000D + 0.5D) / 10D),
          'name', x.name))), 1, 2),
        s -> concat(s.name, ':', format_string('%.1f', -s.neg_share), '%')), ',')
  END
"""


def top_ads_json(ranked: Column) -> Column:
    """Compact JSON list of one-key objects from ``array<struct<ads_id, clicks>>``
    in rank order: ``[{"17":9},{"3":4}]``."""
    return F.to_json(F.transform(ranked, lambda x: F.create_map(x["ads_id"], x["clicks"])))
