"""Company-name and URL normalisation used for duplicate keys and name repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.functions.text import col, is_blank, strip

# Largest suffix table that is shipped to every task; beyond it the lookup is a shuffled join.
SUFFIX_BROADCAST_LIMIT = 1_000_000


def normalize_url(c: Column | str) -> Column:
    """Strip, lower-case, drop one ``http(s)://``, one ``www.`` and all trailing slashes.

    Path, query and fragment stay. Null gives ``""``.
    """
    s = F.lower(strip(F.coalesce(col(c), F.lit(""))))
    return F.regexp_replace(s, r"^(https?://)?(www\.)?|/+\z", "")


def normalize_company(c: Column | str) -> Column:
    """Strip and lower-case only; legal forms and inner spaces stay. Null gives ``""``."""
    return F.lower(strip(F.coalesce(col(c), F.lit(""))))


def dedupe_key(name: Column | str, url: Column | str, fallback_url: Column | str) -> Column:
    """Company key ``name||url``: the normalised name, two bars, and the normalised
    canonical URL, or the given URL where the canonical one is blank."""
    chosen = F.when(is_blank(url), F.coalesce(col(fallback_url), F.lit(""))).otherwise(col(url))
    return F.concat(normalize_company(name), F.lit("||"), normalize_url(chosen))


def url_host(c: Column | str) -> Column:
    """Lower-cased host: the text after an optional scheme and before the first ``/``."""
    return F.lower(F.regexp_extract(strip(col(c)), r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?([^/]*)", 1))


def with_base_domain(df: DataFrame, url: str, suffixes: DataFrame, out: str = "base_domain") -> DataFrame:
    """Add the registrable name of ``url``: the label just left of the longest public suffix.

    ``https://shop.acme.co.uk/x`` gives ``acme``. Null when there is no URL, no suffix of
    the table matches the host on a dot boundary, or no label is left of the suffix.

    ``suffixes`` has a ``suffix`` column (``de``, ``co.uk``, ...). The lookup is one left
    join per suffix depth on the host's last labels; the longest matching depth wins. The
    suffix table is a bounded reference list, so it is broadcast after its size is checked.
    """
    sfx = suffixes.select(F.lower(strip("suffix")).alias("suffix")).where(F.col("suffix") != "").distinct()
    sfx = sfx.withColumn("_depth", F.size(F.split("suffix", r"\.")))
    stats = sfx.agg(F.count("*").alias("n"), F.max("_depth").alias("depth")).first()
    n_suffixes, max_depth = stats["n"], stats["depth"] or 0
    small = n_suffixes <= SUFFIX_BROADCAST_LIMIT

    labels = F.split(url_host(F.col(url)), r"\.")
    work = df.withColumn("_labels", F.when(~is_blank(url), labels))
    hits = []
    for d in range(1, max_depth + 1):
        tail, hit = f"_tail{d}", f"_hit{d}"
        work = work.withColumn(
            tail,
            F.when(F.size("_labels") >= d, F.array_join(F.slice("_labels", -d, d), ".")),
        )
        side = sfx.where(F.col("_depth") == d).select(F.col("suffix").alias(tail), F.lit(True).alias(hit))
        work = work.join(F.broadcast(side) if small else side, on=tail, how="left").drop(tail)
        hits.append(hit)
    # The longest matching suffix decides; with no label left of it the result is null.
    longest = F.lit(None).cast("string")
    for d in range(1, max_depth + 1):
        label = F.try_element_at(F.col("_labels"), F.lit(-(d + 1)))
        longest = F.when(F.coalesce(F.col(f"_hit{d}"), F.lit(False)), F.when(label != "", label)).otherwise(longest)
    return work.withColumn(out, longest).drop("_labels", *hits)
