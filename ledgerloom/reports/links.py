"""Record linkage reports: settlement groups, correction chains, and duplicate suppliers or items."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sort_array,
    when,
)

from ledgerloom.functions.numbers import cast_to_total_type, or_zero, total
from ledgerloom.functions.text import ascii_upper, trim_to_null, words
from ledgerloom.operators.graphs import (
    connected_components,
    shared_value_components,
    find_roots,
)
from ledgerloom.operators.similarity import expand_member_pairs, find_similar_pairs
from ledgerloom.operators.skew import salted_group_facts
from ledgerloom.parameters import ParameterError
from ledgerloom.rules import CHECK_KEY, effective_payments
from ledgerloom.runtime import pin
from ledgerloom.sources.tables import ErpTables, Source, open_tables


def settlement_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each paid voucher to a connected component of vouchers and checks that must be reconciled together."""
    payments = effective_payments(open_tables(spark, source))
    components = shared_value_components(payments, "voucher_no", CHECK_KEY, "group_id")

    def add_group_id(df: DataFrame) -> DataFrame:
        return df.join(components, "voucher_no", "left").withColumn(
            "group_id", coalesce("group_id", "voucher_no")
        )

    vouchers = pin(add_group_id(payments.select("voucher_no").distinct()))
    # All vouchers paid by a check are in the same group, so any one of them identifies the check's group.
    checks = add_group_id(
        payments.groupBy(*CHECK_KEY).agg(
            F.min("voucher_no").alias("voucher_no"), total("amount_paid").alias("paid")
        )
    )
    group_sizes = vouchers.groupBy("group_id").agg(count("*").alias("group_vouchers"))
    check_totals = checks.groupBy("group_id").agg(
        count("*").alias("group_checks"), F.sum("paid").alias("group_paid")
    )
    return salted_group_facts(
        vouchers,
        group_sizes.join(check_totals, "group_id"),
        ["group_id"],
        ["voucher_no"],
    ).select(
        "voucher_no",
        "group_id",
        "group_vouchers",
        "group_checks",
        *cast_to_total_type("group_paid"),
    )


def supplier_duplicate_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each supplier ID to a cluster of IDs connected by shared phone numbers or email addresses."""
    vendors = open_tables(spark, source)["vendor_master"]
    digits = regexp_replace("address.central_phone_number", "[^0-9]", "")
    phone = when(digits.rlike("[1-9]"), digits)
    email = lower(trim_to_null("address.email_address"))
    contacts = vendors.select(
        "vendor_id", posexplode(array(phone, email)).alias("channel", "contact")
    ).dropna()
    components = shared_value_components(
        contacts, "vendor_id", ["channel", "contact"], "cluster_id"
    )
    clustered_df = (
        vendors.select("vendor_id")
        .distinct()
        .join(components, "vendor_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "vendor_id"))
    )
    duplicate_counts = components.groupBy("cluster_id").count()
    return salted_group_facts(
        clustered_df, duplicate_counts, ["cluster_id"], ["vendor_id"], "left"
    ).select("vendor_id", "cluster_id", (or_zero("count") + 1).alias("cluster_size"))


def voucher_reference_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each voucher's correction chain to its root voucher and add the net amount of all vouchers with that root."""
    vouchers = open_tables(spark, source)["apinv_hdr"]
    invoice_key = ["company_no", "vendor_id", "invoice"]
    invoices = vouchers.withColumn("invoice", trim_to_null("invoice_no"))
    originals = invoices.groupBy(*invoice_key).agg(F.min("voucher_no").alias("parent"))
    corrections = vouchers.withColumn(
        "invoice", trim_to_null("voucher_ref_inv_no")
    ).dropna(subset=invoice_key)
    # Requiring the parent to have a lower voucher number prevents cycles.
    edges = pin(
        salted_group_facts(corrections, originals, invoice_key, ["voucher_no"])
        .filter(col("parent") < col("voucher_no"))
        .select(col("voucher_no").alias("node"), "parent")
    )
    chains = edges.join(find_roots(edges), "node")
    hierarchy_df = vouchers.join(
        chains, col("voucher_no") == col("node"), "left"
    ).select(
        "voucher_no",
        col("parent").alias("parent_voucher_no"),
        coalesce("root", "voucher_no").alias("root_voucher_no"),
        or_zero("depth").alias("depth"),
        "invoice_amount",
    )
    root_totals = hierarchy_df.groupBy("root_voucher_no").agg(
        total("invoice_amount").alias("family_amount")
    )
    return salted_group_facts(
        hierarchy_df, root_totals, ["root_voucher_no"], ["voucher_no"]
    ).select(
        "voucher_no",
        "parent_voucher_no",
        "root_voucher_no",
        "depth",
        *cast_to_total_type("family_amount"),
    )


def _find_similar_descriptions(
    tables: ErpTables, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the pairs of similar token sets and the items in each set. Sets are deduplicated before comparison."""
    if not 0 < threshold <= 1:
        raise ParameterError(
            f"threshold must be above 0 and at most 1, got {threshold!r}"
        )
    tokens = sort_array(array_distinct(words(ascii_upper("item_desc"))))
    tokenized_df = pin(
        tables["inv_mast"]
        .filter(trim_to_null("item_desc").isNotNull())
        .select(col("inv_mast_uid").alias("member"), tokens.alias("words"))
    )
    token_sets = pin(
        tokenized_df.groupBy("words").agg(
            F.min("member").alias("id"), count("*").alias("group_size")
        )
    )
    members = salted_group_facts(tokenized_df, token_sets, ["words"], ["member"]).drop(
        "words"
    )
    return find_similar_pairs(token_sets, Fraction(str(threshold))), members


def similar_items(
    spark: SparkSession, source: Source, *, threshold: float = 0.8
) -> DataFrame:
    """Return all pairs of items whose descriptions have a token similarity of at least ``threshold``.

    n items with the same description produce n(n-1)/2 pairs. ``similar_item_groups`` represents them in n rows.
    """
    pairs, members = _find_similar_descriptions(open_tables(spark, source), threshold)
    duplicate_sets = members.filter(
        (col("member") == col("id")) & (col("group_size") > 1)
    )
    self_pairs = duplicate_sets.select(
        col("id").alias("id_a"), col("id").alias("id_b"), lit(1.0).alias("similarity")
    )
    return expand_member_pairs(pairs.unionByName(self_pairs), members).toDF(
        "uid_a", "uid_b", "similarity"
    )


def similar_item_groups(
    spark: SparkSession, source: Source, *, threshold: float = 0.8
) -> DataFrame:
    """Return the items that have a near-duplicate as merge candidates, labeled with their group's lowest item ID."""
    pairs, members = _find_similar_descriptions(open_tables(spark, source), threshold)
    components = connected_components(
        pairs.select(col("id_a").alias("node"), col("id_b").alias("parent"))
    )
    item_groups = members.join(components, col("id") == col("node"), "left").select(
        col("member").alias("inv_mast_uid"), coalesce("parent", "id").alias("group_id")
    )
    group_sizes = item_groups.groupBy("group_id").agg(count("*").alias("group_size"))
    return salted_group_facts(
        item_groups,
        group_sizes.filter(col("group_size") > 1),
        ["group_id"],
        ["inv_mast_uid"],
    )
