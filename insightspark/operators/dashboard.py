"""Dashboard shaping: chart rows, KPIs, ranked feeds, insights and report text.

Everything is keyed by dataset_id.  Row-level orderings that can span a
whole dataset (chart positions, feed ranks, breakdown ranks) use the
range-partitioned ranking; per-dataset lists that are bounded by the number
of metrics (KPIs, trends, insights) use ordinary windows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insightspark.functions.constants import METRIC_COLUMNS
from insightspark.functions.formatting import one_decimal, signed_percent
from insightspark.functions.ordering import rank_in_order, with_halo
from insightspark.operators.series import metric_order

CHART_FLAGS = [f"_chart_{m}" for m in METRIC_COLUMNS]
# Order of a dataset's chart rows; ``position`` counts them in it.
CHART_ORDER = ("date", "row_index", "row_id")


def chart_metrics(roles: DataFrame) -> DataFrame:
    """Per dataset, one flag per metric: numeric and not an identifier."""
    ok = (F.col("data_type") == "numeric") & (F.col("role") != "identifier")
    return roles.groupBy("dataset_id").agg(
        *[F.coalesce(F.max(F.when(ok & (F.col("column_name") == m), F.lit(True))), F.lit(False)).alias(f"_chart_{m}") for m in METRIC_COLUMNS]
    )


def first_chart_metrics(flags: DataFrame, k: int = 3) -> DataFrame:
    """(dataset_id, metric) for the first ``k`` chart metrics in the fixed order."""
    listed = F.filter(
        F.array(*[F.when(F.col(f"_chart_{m}"), F.lit(m)) for m in METRIC_COLUMNS]), lambda x: x.isNotNull()
    )
    return flags.select("dataset_id", F.explode(F.slice(listed, 1, k)).alias("metric"))


def chart_rows(panel: DataFrame, flags: DataFrame) -> DataFrame:
    """Rows with a date and a chart value: date plus chart metrics as doubles, not numbered yet."""
    joined = panel.join(flags, "dataset_id")
    values = {m: F.when(F.col(f"_chart_{m}"), F.col(m).cast("double")) for m in METRIC_COLUMNS}
    any_value = F.lit(False)
    for v in values.values():
        any_value = any_value | v.isNotNull()
    return joined.where(F.col("obs_time").isNotNull() & any_value).select(
        "dataset_id", "row_id", "row_index", F.col("obs_time").alias("date"), *[v.alias(m) for m, v in values.items()]
    )


def dashboard_series(panel: DataFrame, flags: DataFrame) -> DataFrame:
    """The chart rows of every dataset with their position in order of date."""
    ranked = rank_in_order(chart_rows(panel, flags), ["dataset_id"], CHART_ORDER, rank_col="_p")
    return ranked.select(
        "dataset_id", "row_id", (F.col("_p") + 1).alias("position"), "date", *METRIC_COLUMNS
    )


def chart_values(chart: DataFrame, metrics: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Long (dataset_id, keep..., metric, value) for selected metrics, value non-null.

    The selected metrics of a dataset are few, so they are joined to its rows as one list.
    """
    chosen = metrics.groupBy("dataset_id").agg(F.collect_set("metric").alias("_chosen"))
    cell = lambda m: F.when(F.array_contains("_chosen", m) & F.col(m).isNotNull(), F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")))
    cells = F.filter(F.array(*[cell(m) for m in METRIC_COLUMNS]), lambda x: x.isNotNull())
    long = chart.join(chosen, "dataset_id").select("dataset_id", *keep, F.explode(cells).alias("_c"))
    return long.select("dataset_id", *keep, "_c.metric", "_c.value")


def latest_change(chart: DataFrame, flags: DataFrame, order: Sequence[str] = ("position",)) -> DataFrame:
    """Latest and previous value and percent change of each dataset's first three chart metrics.

    ``order`` names the columns that order the rows: their position, or ``CHART_ORDER`` for rows without one.
    """
    vals = chart_values(chart, first_chart_metrics(flags), order)
    last2 = Window.partitionBy("dataset_id", "metric").orderBy(*[F.col(c).desc() for c in order])
    top = vals.withColumn("_rn", F.row_number().over(last2)).where(F.col("_rn") <= 2)
    agg = top.groupBy("dataset_id", "metric").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("value"))).alias("latest"),
        F.max(F.when(F.col("_rn") == 2, F.col("value"))).alias("previous"),
    )
    change = F.when(F.col("previous").isNull() | (F.col("previous") == 0), F.lit(0.0)).otherwise(
        F.lit(100.0) * (F.col("latest") - F.col("previous")) / F.col("previous")
    )
    return agg.select("dataset_id", "metric", "latest", "previous", change.alias("change_pct"))


def key_metrics(latest: DataFrame, findings: DataFrame) -> DataFrame:
    """KPIs: latest value and change with the reported trend, else a change-based trend."""
    rep = findings.where(F.col("reported")).select(
        "dataset_id", "metric", F.col("direction").alias("_dir"), F.col("confidence").alias("_conf")
    )
    j = latest.join(rep, ["dataset_id", "metric"], "left")
    from_trend = F.when(F.col("_dir") == "increasing", F.lit("up")).when(F.col("_dir") == "decreasing", F.lit("down")).otherwise(F.lit("stable"))
    from_change = F.when(F.col("change_pct") > 0.1, F.lit("up")).when(F.col("change_pct") < -0.1, F.lit("down")).otherwise(F.lit("stable"))
    has = F.col("_dir").isNotNull()
    return j.select(
        "dataset_id",
        "metric",
        F.col("latest").alias("value"),
        "change_pct",
        F.when(has, from_trend).otherwise(from_change).alias("trend"),
        F.when(has, F.col("_conf")).otherwise(F.lit(0.5)).alias("confidence"),
    )


def series_extent(chart: DataFrame) -> DataFrame:
    """Record count and first and last calendar date of each dataset's chart rows."""
    return chart.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.to_date(F.min("date")).alias("first_date"),
        F.to_date(F.max("date")).alias("last_date"),
    )


def _severity_order(col: str = "severity") -> Column:
    return F.when(F.col(col) == "high", 0).when(F.col(col) == "medium", 1).when(F.col(col) == "low", 2).otherwise(3)


def anomaly_feed(found: DataFrame) -> DataFrame:
    """Anomaly list per dataset: deviation from expected, arrow and feed order."""
    dev = F.when(F.col("expected") != 0, F.lit(100.0) * (F.col("value") - F.col("expected")) / F.col("expected"))
    pre = found.withColumn("deviation_pct", dev).withColumn("_sev", _severity_order()).withColumn("_mo", metric_order())
    ranked = rank_in_order(
        pre,
        ["dataset_id"],
        [F.col("ts").desc(), F.col("_sev"), F.col("confidence").desc(), F.col("_mo"), F.col("seq")],
        rank_col="_r",
    )
    text = F.when(F.col("expected") == 0, F.lit("n/a")).otherwise(signed_percent(F.col("deviation_pct")))
    arrow = F.when(
        F.col("deviation_pct").isNotNull() & (F.abs("deviation_pct") >= 5),
        F.when(F.col("deviation_pct") > 0, F.lit("up")).when(F.col("deviation_pct") < 0, F.lit("down")),
    )
    return ranked.select(
        "dataset_id",
        (F.col("_r") + 1).alias("feed_rank"),
        "metric",
        "seq",
        "ts",
        "value",
        "expected",
        "severity",
        "confidence",
        "deviation_pct",
        text.alias("deviation_text"),
        arrow.alias("arrow"),
    )


def anomaly_markers(chart: DataFrame, found: DataFrame, metrics: DataFrame) -> DataFrame:
    """Chart rows of selected metrics marked when the point is an anomaly."""
    # One row per chart row, so that charts are joined before they are split into metrics.
    marks = found.groupBy("dataset_id", "row_id").agg(F.map_from_entries(F.collect_list(F.struct("metric", "severity"))).alias("_marks"))
    vals = chart_values(chart.join(marks, ["dataset_id", "row_id"], "left"), metrics, ["row_id", "position", "date", "_marks"])
    return vals.withColumn("_sev", F.col("_marks")[F.col("metric")]).select(
        "dataset_id",
        "row_id",
        "position",
        "date",
        "metric",
        "value",
        F.col("_sev").isNotNull().alias("is_anomaly"),
        F.col("_sev").alias("severity"),
        F.date_format("date", "MMM yyyy").alias("month_label"),
    )


def selected_metrics(flags: DataFrame, metrics: Sequence[str] | None = None) -> DataFrame:
    """Metrics to overlay: the given names, else each dataset's first three chart metrics."""
    if metrics is None:
        return first_chart_metrics(flags)
    return flags.select("dataset_id", F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric"))


def key_insights(
    findings: DataFrame,
    found: DataFrame,
    correlations: DataFrame,
    top: int = 10,
    order: Callable[[str], Column] = metric_order,
    label: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Top ranked insights per dataset from trends, strong anomalies and the strongest correlation.

    ``order`` and ``label`` give the place and the shown name of the metric that a column holds.
    """
    trends = findings.where(F.col("reported")).select(
        "dataset_id",
        F.lit("trend").alias("type"),
        label("metric").alias("metric"),
        order("metric").alias("_order"),
        F.when(F.abs("slope") > 1, F.lit("high")).otherwise(F.lit("medium")).alias("priority"),
        "confidence",
        F.concat(label("metric"), F.lit(" shows "), F.col("direction"), F.lit(" trend")).alias("title"),
    )
    strong = found.where(F.col("confidence") > 0.7).groupBy("dataset_id", "metric").agg(F.count(F.lit(1)).alias("_k"))
    anomalies = strong.select(
        "dataset_id",
        F.lit("anomaly").alias("type"),
        label("metric").alias("metric"),
        order("metric").alias("_order"),
        F.lit("high").alias("priority"),
        F.lit(0.8).alias("confidence"),
        F.concat(F.col("_k").cast("string"), F.lit(" significant anomalies in "), label("metric")).alias("title"),
    )
    corr = correlations.where((F.col("rank") == 1) & (F.abs("r") > 0.7)).select(
        "dataset_id",
        F.lit("correlation").alias("type"),
        F.concat(label("column_1"), F.lit(" & "), label("column_2")).alias("metric"),
        order("column_1").alias("_order"),
        F.lit("medium").alias("priority"),
        "confidence",
        F.concat(F.lit("Strong correlation between "), label("column_1"), F.lit(" and "), label("column_2")).alias("title"),
    )
    cands = trends.unionByName(anomalies).unionByName(corr)
    type_order = F.when(F.col("type") == "trend", 0).when(F.col("type") == "anomaly", 1).otherwise(2)
    ranking = Window.partitionBy("dataset_id").orderBy(
        F.when(F.col("priority") == "high", 0).otherwise(1), F.col("confidence").desc(), type_order, "_order"
    )
    return (
        cands.withColumn("rank", F.row_number().over(ranking).cast("int"))
        .where(F.col("rank") <= top)
        .select("dataset_id", "rank", "type", "metric", "priority", "confidence", "title")
    )


def insight_sources(insights: DataFrame, series: DataFrame, found: DataFrame, correlations: DataFrame, panel: DataFrame) -> DataFrame:
    """The stored rows behind every key insight, with their values.

    A trend rests on its whole series, an anomaly insight on the points that its title counts, and
    a correlation on all rows that hold both columns.
    """
    of = lambda kind: insights.where(F.col("type") == kind)
    keys = ["dataset_id", "metric"]
    nothing = F.lit(None).cast("double").alias("value_2")
    point = ["dataset_id", "rank", "row_id", "type", F.col("ts").alias("obs_time"), "value", nothing]
    trends = series.join(of("trend").select(*keys, "rank", "type"), keys).select(*point)
    anomalies = found.where(F.col("confidence") > 0.7).drop("rank", "type").join(of("anomaly").select(*keys, "rank", "type"), keys).select(*point)
    columns = correlations.where(F.col("rank") == 1).select("dataset_id", "column_1", "column_2")
    pairs = of("correlation").select("dataset_id", "rank", "type").join(columns, "dataset_id")
    number = lambda column: F.coalesce(*[F.when(F.col(column) == m, F.col(m).cast("double")) for m in METRIC_COLUMNS])
    rows = panel.join(pairs, "dataset_id").select(
        "dataset_id", "rank", "row_id", "type", "obs_time", number("column_1").alias("value"), number("column_2").alias("value_2")
    )
    return trends.unionByName(anomalies).unionByName(rows.where("value is not null and value_2 is not null"))


def insight_descriptions(insights: DataFrame, texts: DataFrame, correlations: DataFrame) -> DataFrame:
    """Add a sentence on each insight: a trend's explanation, a number of anomalies or a correlation's direction."""
    trends = texts.select("dataset_id", "metric", "explanation", F.lit("trend").alias("type"))
    pairs = correlations.where(F.col("rank") == 1).select(
        "dataset_id", F.lit("correlation").alias("type"), F.format_string("Strong %s correlation between %s and %s", "direction", "column_1", "column_2").alias("_pair")
    )
    count = F.regexp_extract("title", r"^(\d+) ", 1)
    description = F.when(
        F.col("type") == "anomaly", F.concat(F.lit("Found "), count, F.lit(" data points that deviate significantly from normal patterns"))
    ).otherwise(F.coalesce("explanation", "_pair", "title"))
    described = insights.join(trends, ["dataset_id", "metric", "type"], "left").join(pairs, ["dataset_id", "type"], "left")
    return described.select(*insights.columns, description.alias("description"))


def insight_feed(insights: DataFrame, ranking: DataFrame, texts: DataFrame, correlations: DataFrame) -> DataFrame:
    """Insight cards per dataset with impact, top-three-trend fallback and highlights."""
    impact = F.when(F.col("priority").isin("high", "medium", "low"), F.col("priority")).otherwise(F.lit("medium"))
    cards = insights.select("dataset_id", "rank", "type", "metric", "title", "confidence", impact.alias("impact"))
    fallback = (
        ranking.join(insights.select("dataset_id").distinct(), "dataset_id", "left_anti")
        .where(F.col("rank") <= 3)
        .select(
            "dataset_id",
            "rank",
            F.lit("trend").alias("type"),
            "metric",
            F.concat(F.col("metric"), F.lit(" shows "), F.col("direction")).alias("title"),
            "confidence",
            F.lit("medium").alias("impact"),
        )
    )
    all_cards = cards.unionByName(fallback)
    described = insight_descriptions(all_cards, texts, correlations)
    high_rank = Window.partitionBy("dataset_id", F.col("impact") == "high").orderBy("rank")
    highlighted = (F.col("impact") == "high") & (F.row_number().over(high_rank) <= 2)
    return described.select(
        "dataset_id",
        F.col("rank").cast("int").alias("rank"),
        "type",
        "title",
        "description",
        "confidence",
        "impact",
        highlighted.alias("highlighted"),
    )


def period_changes(
    chart: DataFrame, flags: DataFrame, sort_by: str = "date", direction: str = "desc", order: Sequence[str] = ("position",)
) -> DataFrame:
    """Breakdown rows sorted by a column with each metric's change against the adjacent row.

    ``order`` breaks ties: the rows' position, or ``CHART_ORDER`` for rows without one.
    """
    if sort_by != "date" and sort_by not in METRIC_COLUMNS:
        raise ValueError(f"unknown sort column: {sort_by}")
    if direction not in ("asc", "desc"):
        raise ValueError("direction must be 'asc' or 'desc'")
    key = F.col(sort_by)
    key = key.desc_nulls_last() if direction == "desc" else key.asc_nulls_last()
    ranked = rank_in_order(chart, ["dataset_id"], [key, *order], rank_col="_r")
    # The adjacent row is found before rows are split into metrics.
    later = direction == "desc"
    halo = with_halo(ranked.select("dataset_id", "row_id", "_r", *METRIC_COLUMNS), "_r", before=0 if later else 1, after=1 if later else 0)
    adjacent = (F.lead if later else F.lag)(F.struct(*METRIC_COLUMNS)).over(Window.partitionBy("dataset_id", "_blk").orderBy("_r"))
    rows = halo.withColumn("_next", adjacent).where(~F.col("_halo")).join(flags, "dataset_id")
    cell = lambda m: F.when(F.col(f"_chart_{m}"), F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col("_next")[m].alias("adj")))
    cells = F.filter(F.array(*[cell(m) for m in METRIC_COLUMNS]), lambda x: x.isNotNull())
    j = rows.select(
        "dataset_id", "row_id", (F.col("_r") + 1).alias("display_rank"), F.col("_next").isNotNull().alias("_has_adj"), F.explode(cells).alias("_c")
    ).select("dataset_id", "row_id", "display_rank", "_has_adj", "_c.metric", "_c.value", F.col("_c.adj").alias("_adj"))
    change = (
        F.when(~F.col("_has_adj") | F.col("value").isNull(), F.lit(None).cast("double"))
        .when(F.col("_adj").isNull() | (F.col("_adj") == 0), F.lit(0.0))
        .otherwise(F.lit(100.0) * (F.col("value") - F.col("_adj")) / F.col("_adj"))
    )
    return j.select(
        "dataset_id", "row_id", "display_rank", "metric", "value", change.alias("change_pct")
    ).withColumn("shown", F.coalesce(F.abs("change_pct") > 0.1, F.lit(False)))


def value_text(v: Column) -> Column:
    """Compact KPI text: 1.2M, 3.4K, percent for fractions, else grouped digits."""
    plain = F.regexp_replace(F.regexp_replace(F.format_number(v, 3), r"0+$", ""), r"\.$", "")
    return (
        F.when(v.isNull(), F.lit("-"))
        .when(v >= 1_000_000, F.concat(one_decimal(v / 1_000_000, "away"), F.lit("M")))
        .when(v >= 1_000, F.concat(one_decimal(v / 1_000, "away"), F.lit("K")))
        .when((v > 0) & (v < 1), F.concat(one_decimal(v * 100, "away"), F.lit("%")))
        .otherwise(F.when(F.format_number(v, 3).contains("."), plain).otherwise(F.format_number(v, 3)))
    )


def _date_text(col: str) -> Column:
    return F.coalesce(F.date_format(F.col(col), "dd MMM yyyy"), F.lit("-"))


def report_format(kpis: DataFrame, extent: DataFrame) -> DataFrame:
    """Report text for KPI values, changes, dates and confidence bands."""
    j = kpis.join(extent, "dataset_id", "left")
    band = F.when(F.col("confidence") >= 0.8, F.lit("high")).when(F.col("confidence") >= 0.6, F.lit("medium")).otherwise(F.lit("low"))
    return j.select(
        "dataset_id",
        "metric",
        value_text(F.col("value")).alias("value_text"),
        signed_percent(F.col("change_pct"), "away").alias("change_text"),
        _date_text("first_date").alias("first_text"),
        _date_text("last_date").alias("last_text"),
        band.alias("band"),
    )
