"""Reversible dictionary encoding of categorical columns as integers.

A *domain* is a dictionary shared by one or more columns. Fitting produces a code table with the
schema (column_name, original_value, imputed_value), where `column_name` identifies the domain.
Encoding and decoding are lookups in that table. Street addresses make the location domain grow
with the number of trips, so no dictionary is assumed to fit on a single machine.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import ColumnOrName, column, matching_labels, total
from meterline.operators.joins import (
    lookup_join,
    can_broadcast,
    estimate_row_bytes,
    anti_join,
)
from meterline.operators.ordering import with_row_number
from meterline.schema import CODE_SCHEMA, ROUTE_COLUMNS
from meterline.sources.tables import constant_rows, constant_table

Domains = Mapping[str, Sequence[str]]

LOCATION = "location"
BOOKED_COLUMN = "ordered_through_phone_or_app"
CATEGORY_KEY = ("column_name", "original_value")

# Codes for the two binary columns, which do not depend on the data.
FIXED_CODES = {
    "store_and_fwd_flag": {"N": 0, "Y": 1},
    BOOKED_COLUMN: {"Street-hail": 0, "Dispatch": 1},
}

# Domains fitted to the data, mapped to their columns.
FITTED_DOMAINS: Domains = {
    "rate_type": ("rate_type",),
    LOCATION: ROUTE_COLUMNS,
    "payment_type": ("payment_type",),
}

ALL_DOMAINS: Domains = {
    "store_and_fwd_flag": ("store_and_fwd_flag",),
    **FITTED_DOMAINS,
    BOOKED_COLUMN: (BOOKED_COLUMN,),
}


def unpivot_categories(
    df: DataFrame, domains: Domains, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the domains' columns to long format; `slot` is the column's index in its domain."""
    category_structs = [
        F.struct(
            F.lit(domain).alias("column_name"),
            column(name).alias("original_value"),
            F.lit(slot).alias("slot"),
        )
        for domain, names in domains.items()
        for slot, name in enumerate(names)
    ]
    return df.select(*id_cols, F.inline(F.array(*category_structs)))


def find_categories(
    df: DataFrame, domains: Domains = FITTED_DOMAINS, within: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct values of all domains, including null, in a single scan."""
    return (
        unpivot_categories(df, domains, within)
        .select(*within, *CATEGORY_KEY)
        .distinct()
    )


def assign_category_codes(
    categories: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Assign zero-based codes to distinct categories in code-point order, with nulls last."""
    order_by = [F.asc_nulls_last("original_value")]
    return with_row_number(
        categories, [*within, "column_name"], order_by, "imputed_value"
    )


def fit_codes(
    df: DataFrame, domains: Domains = FITTED_DOMAINS, within: Sequence[str] = ()
) -> DataFrame:
    """Fit a dictionary for each domain, separately per `within` group if given."""
    return assign_category_codes(find_categories(df, domains, within), within)


def fixed_code_rows() -> Column:
    """Return `FIXED_CODES` as an array of code table rows."""
    rows = [
        (domain, *pair)
        for domain, codes in FIXED_CODES.items()
        for pair in codes.items()
    ]
    return constant_rows(rows, CODE_SCHEMA)


def with_fixed_codes(codes: DataFrame) -> DataFrame:
    """Add `FIXED_CODES` to a code table, whether or not their values occur in the data."""
    return constant_table(codes.sparkSession, fixed_code_rows()).unionByName(codes)


def fit_code_table(trips: DataFrame) -> DataFrame:
    """Build the full code table for the trips, with both fixed and fitted codes."""
    return with_fixed_codes(fit_codes(trips))


def assign_new_codes(
    codes: DataFrame, categories: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Assign codes to distinct unseen categories by `order_by`, after each domain's highest code."""
    unseen_df = anti_join(categories, codes, CATEGORY_KEY)
    numbered_df = with_row_number(unseen_df, ["column_name"], order_by, "imputed_value")
    offsets_df = codes.groupBy("column_name").agg(
        (F.max("imputed_value") + 1).alias("next_free")
    )
    joined_df = lookup_join(
        numbered_df, offsets_df, "column_name", {"column_name": {"next_free": "_shift"}}
    )
    code = F.col("imputed_value") + F.coalesce("_shift", F.lit(0))
    return joined_df.withColumn("imputed_value", code).drop("_shift")


def get_domain_codes(codes: DataFrame, domain: str) -> DataFrame:
    """Filter a code table to one domain. Code numbering restarts in each domain."""
    return codes.filter(F.col("column_name") == domain)


def fixed_code(value: ColumnOrName, domain: str) -> Column:
    """Return the value's code from `FIXED_CODES`, or null if it has none."""
    cases = [
        F.when(column(value) == category, code)
        for category, code in FIXED_CODES[domain].items()
    ]
    return F.coalesce(*cases).cast("bigint")


def encode_flags(trips: DataFrame) -> DataFrame:
    """Encode `store_and_fwd_flag` in place and replace `trip_type` with a trailing `BOOKED_COLUMN`."""
    flag_col = "store_and_fwd_flag"
    encoded_cols = {
        flag_col: fixed_code(flag_col, flag_col),
        BOOKED_COLUMN: fixed_code("trip_type", BOOKED_COLUMN),
    }
    return trips.withColumns(encoded_cols).drop("trip_type")


def encode(
    df: DataFrame,
    codes: DataFrame,
    domains: Domains = FITTED_DOMAINS,
    *,
    within: Sequence[str] = (),
    unseen: str | None = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Replace categories with their codes.

    An unseen category becomes null, and a category with several codes gets the lowest.
    `unseen` names an optional output column listing the columns with an unseen, non-null value.
    `skewed_like` is a DataFrame with the same hot keys that is cheaper to sample than `df`.
    """
    broadcast_domains = _find_broadcastable_domains(codes, domains)
    skew_source_df = df if skewed_like is None else skewed_like
    code_cols = {name: f"_code_{name}" for names in domains.values() for name in names}
    for domain, names in domains.items():
        lookup_df = (
            get_domain_codes(codes, domain)
            .groupBy(*within, "original_value")
            .agg(F.min("imputed_value").alias("code"))
        )
        outputs = {name: {"code": code_cols[name]} for name in names}
        join_options = {
            "small": domain in broadcast_domains,
            "skewed_like": skew_source_df,
        }
        df = lookup_join(
            df, lookup_df, "original_value", outputs, within=within, **join_options
        )
    if unseen:
        unseen_flags = {
            n: column(n).isNotNull() & column(code).isNull()
            for n, code in code_cols.items()
        }
        df = df.withColumn(unseen, matching_labels(unseen_flags))
    encoded_df = df.withColumns(
        {name: column(code) for name, code in code_cols.items()}
    )
    return encoded_df.drop(*code_cols.values())


def decode(
    df: DataFrame, codes: DataFrame, domains: Domains, *, orphans: str | None = None
) -> DataFrame:
    """Replace codes with their categories. Null and unknown codes become null.

    `orphans` names an optional output column counting each row's unknown, non-null codes.
    """
    broadcast_domains = _find_broadcastable_domains(codes, domains)
    lookup_aliases = {
        name: {"original_value": f"_value_{name}", "imputed_value": f"_listed_{name}"}
        for names in domains.values()
        for name in names
    }
    for domain, names in domains.items():
        outputs = {name: lookup_aliases[name] for name in names}
        lookup_df = get_domain_codes(codes, domain)
        df = lookup_join(
            df, lookup_df, "imputed_value", outputs, small=domain in broadcast_domains
        )
    if orphans:
        orphan_flags = [
            (column(name).isNotNull() & column(aliases["imputed_value"]).isNull()).cast(
                "int"
            )
            for name, aliases in lookup_aliases.items()
        ]
        df = df.withColumn(orphans, total(orphan_flags))
    decoded_df = df.withColumns(
        {n: column(a["original_value"]) for n, a in lookup_aliases.items()}
    )
    return decoded_df.drop(
        *[
            temp_col
            for aliases in lookup_aliases.values()
            for temp_col in aliases.values()
        ]
    )


def _find_broadcastable_domains(codes: DataFrame, domains: Collection[str]) -> set[str]:
    """Return the domains small enough to broadcast, estimating all sizes in a single pass."""
    sizes = codes.agg(
        *[
            F.sum(F.when(F.col("column_name") == domain, estimate_row_bytes(codes)))
            for domain in domains
        ]
    ).first()
    domain_sizes = zip(domains, sizes, strict=True)
    return {
        domain
        for domain, size in domain_sizes
        if can_broadcast(codes.sparkSession, size or 0)
    }
