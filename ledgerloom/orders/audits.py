"""Data quality checks for orders: payload profiling, staged data validation, and reconciliation with the ERP."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    flatten,
    inline,
    inline_outer,
    last_day,
    lit,
    make_date,
    map_entries,
    min_by,
    substring,
    transform,
    when,
)

from ledgerloom.functions.codes import none_set
from ledgerloom.functions.columns import array_size_or_zero, null_to_empty_array, record
from ledgerloom.functions.dates import ZERO_DATES, format_month_day_year
from ledgerloom.functions.numbers import is_numeric, or_zero
from ledgerloom.functions.text import trim, trim_to_null
from ledgerloom.operators.joins import union_all
from ledgerloom.operators.nesting import collect_sorted, first_in_order
from ledgerloom.operators.skew import salted_group_facts
from ledgerloom.orders.layouts import HEADER_LAYOUT, LINE, Field, FieldKind, Layout
from ledgerloom.orders.payloads import (
    PARSING_SETTINGS,
    variant_to_text,
    parse_raw_orders,
)
from ledgerloom.orders.staging import is_flagged_exported, open_staging
from ledgerloom.runtime import pin, session_settings
from ledgerloom.sources.tables import Source, open_tables


def _formatted_fields(layout: Layout) -> list[Field]:
    return [
        field for field in layout if field.kind in (FieldKind.DATE, FieldKind.PRICE)
    ]


def _formatted_values(df: DataFrame, level: str, layout: Layout) -> DataFrame:
    """Unpivot the date and price fields into one row per input row and field."""
    values = [
        record(
            field=lit(field.name),
            is_date=lit(field.kind is FieldKind.DATE),
            text=trim(field.name),
        )
        for field in _formatted_fields(layout)
    ]
    return df.select("import_set_no", lit(level).alias("level"), inline(array(*values)))


def _classify_date(text: Column, formatted: Column) -> Column:
    month, day, year = (
        substring(formatted, start, length).cast("int")
        for start, length in [(1, 2), (4, 2), (7, 4)]
    )
    days_in_month = dayofmonth(last_day(make_date(year, month, lit(1))))
    return (
        when(text.isin(*ZERO_DATES), "empty")
        .when(formatted.isNull(), "unreadable")
        .when((year == 0) | ~month.between(1, 12), "impossible")
        .when(day.between(1, days_in_month), "ok")
        .otherwise("impossible")
    )


def staged_value_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count staged dates and prices by validation result, since the export does not reject invalid values."""
    sets = open_tables(spark, source)["staged_orders"]
    # Select the nested fields before exploding so that the scan can prune the other columns.
    line_values = arrays_zip(
        *[col(f"order_lines.{field.name}") for field in _formatted_fields(LINE)]
    )
    lines = sets.select("import_set_no", inline(line_values))
    values = union_all(
        [
            _formatted_values(sets, "header", HEADER_LAYOUT),
            _formatted_values(lines, "line", LINE),
        ]
    )
    text = col("text")
    verdict = (
        when(text.isNull() | (text == ""), "empty")
        .when(col("is_date"), _classify_date(text, col("written")))
        .when(is_numeric(text), "ok")
        .otherwise("unreadable")
    )
    return (
        values.withColumn("written", when(col("is_date"), format_month_day_year(text)))
        .groupBy("level", "field", verdict.alias("verdict"))
        .agg(
            count("*").alias("value_count"),
            count_distinct("import_set_no").alias("set_count"),
        )
    )


def _key_usages(level: str, raw_fields: Column) -> Column:
    def to_usage(entry: Column) -> Column:
        return record(
            level=lit(level),
            json_key=entry["key"],
            empty=variant_to_text(entry["value"]).eqNullSafe(""),
        )

    return null_to_empty_array(transform(map_entries(raw_fields), to_usage))


def payload_key_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the occurrences of each header and line JSON key. Intake silently ignores keys that are not ``known``."""
    with session_settings(spark, PARSING_SETTINGS):
        return pin(
            _profile_keys(
                open_tables(spark, source)["orders_received"].select("id", "payload")
            )
        )


def _profile_keys(requests: DataFrame) -> DataFrame:
    orders = parse_raw_orders(requests).select("id", inline_outer("orders"))
    line_usages = null_to_empty_array(
        flatten(transform("lines", lambda line: _key_usages("line", line)))
    )
    usages = orders.select(
        "id", inline(concat(_key_usages("header", col("header")), line_usages))
    )
    key = col("json_key")
    is_known = when(
        col("level") == "header", key.isin([field.json_key for field in HEADER_LAYOUT])
    ).otherwise(key.isin([field.json_key for field in LINE]))
    return usages.groupBy("level", "json_key").agg(
        is_known.alias("known"),
        count("*").alias("records"),
        count_if("empty").alias("empty_records"),
        count_distinct("id").alias("payloads"),
        F.min("id").alias("first_id"),
    )


def staged_order_precheck(
    spark: SparkSession, source: Source, *, staging: str | None = None
) -> DataFrame:
    """Check pending sets before export for references to unknown or retired items and unknown locations.

    An item id is retired if every item with that id is inactive or deleted. A set without lines fails the check.
    """
    tables = open_tables(spark, source)
    pending = open_staging(spark, tables, staging).pending()
    items = tables["inv_mast"].filter(col("item_id") != "").groupBy("item_id")
    items = items.agg(bool_or(none_set("inactive", "delete_flag")).alias("in_use"))
    lines = pending.select(
        "import_set_no",
        inline(arrays_zip("order_lines.line_no", "order_lines.item_id")),
    )
    lines = lines.withColumn("item_id", trim("item_id"))
    enriched_lines = salted_group_facts(
        lines, items, ["item_id"], ["import_set_no", "line_no"], "left"
    )
    in_use = col("in_use")
    item_issues = (
        enriched_lines.filter(~in_use.eqNullSafe(True))
        .groupBy("import_set_no")
        .agg(
            collect_sorted("line_no", where=in_use.isNull()).alias("unknown_lines"),
            collect_sorted("line_no", where=~in_use).alias("retired_lines"),
        )
    )
    locations = tables.setup("location").select(
        col("company_no").alias("company_id"),
        col("location_id").alias("sales_location_id"),
        "location_id",
    )
    enriched_sets = pending.join(
        locations.distinct(), ["company_id", "sales_location_id"], "left"
    )
    line_count = array_size_or_zero("order_lines.line_no")
    location_known = col("location_id").isNotNull()
    return enriched_sets.join(item_issues, "import_set_no", "left").select(
        "import_set_no",
        line_count.alias("line_count"),
        null_to_empty_array("unknown_lines").alias("unknown_lines"),
        null_to_empty_array("retired_lines").alias("retired_lines"),
        location_known.alias("location_known"),
        ((line_count > 0) & col("unknown_lines").isNull() & location_known).alias(
            "passed"
        ),
    )


def exported_order_tracking(
    spark: SparkSession, source: Source, *, staging: str | None = None
) -> DataFrame:
    """Reconcile exported sets with ERP sales orders, matching on customer and job name."""
    tables = open_tables(spark, source)
    orders = (
        tables["oe_order_line"]
        .groupBy("order_no")
        .agg(
            first_in_order(["customer_id", "job_name"], ["line_no"]).alias("header"),
            count("line_no").alias("lines"),
        )
    )
    matches = orders.groupBy(
        "header.customer_id", trim_to_null("header.job_name").alias("job_name")
    ).agg(
        count("*").alias("match_count"),
        F.min("order_no").alias("order_no"),
        min_by("lines", "order_no").alias("booked_lines"),
    )
    sets = open_staging(spark, tables, staging).sets()
    exported = sets.filter(is_flagged_exported()).select(
        "import_set_no",
        "customer_id",
        coalesce(trim("job_name"), lit("")).alias("job_name"),
        array_size_or_zero("order_lines.line_no").alias("staged_lines"),
    )
    outcome = (
        when(col("job_name") == "", "no_reference")
        .when(col("match_count").isNull(), "missing")
        .when(col("match_count") == 1, "found")
        .otherwise("ambiguous")
    )
    return exported.join(matches, ["customer_id", "job_name"], "left").select(
        "import_set_no",
        outcome.alias("outcome"),
        or_zero("match_count").alias("match_count"),
        "order_no",
        "staged_lines",
        "booked_lines",
    )
