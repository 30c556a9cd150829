"""URL filtering with allowlists and blocklists of any size.

Reversing host labels (``www.example.org`` becomes ``org.example.www.``) makes a domain a prefix of
all its subdomains. One range join finds the rule domains that match each host. A second finds,
within each of those domains, the rules whose path is a prefix of the URL's path.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.prefix_join import join_prefixes
from wakeline.llm.words import ascii_lower, null_to_empty

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (``verdict``, ``host``, ``path``) tuples."""
    return spark.createDataFrame(
        list(rules), "verdict STRING, host STRING, path STRING"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Apply the rules (``verdict``, ``host``, ``path``) to the pages (``page_id``, ``url``).

    Returns ``page_id``, ``url``, ``host``, ``path``, the best matching ``rule`` and the ``verdict``
    for each input row. A rule matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest combined host and path takes precedence, with ties going to the longer
    host. Unmatched URLs get the ``default`` verdict.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows get identical
    results. If duplicate rules have conflicting verdicts, block takes precedence. A null rule path
    is treated as empty, and rules with no host or an unknown verdict are ignored. Either input may
    be empty.
    """
    rules = _canonicalize_rules(rules)
    urls_df = pages.groupBy("page_id", "url").agg(F.count("*").alias("n_rows"))
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    probe = F.struct("*", ascii_lower(host).alias("host"), path.alias("path"))
    urls_df = urls_df.select(probe.alias("probe"))

    domains_df = rules.select(
        F.col("domain").alias("key"), F.col("domain").alias("match")
    ).distinct()
    domain_matches_df = join_prefixes(
        urls_df.select(_salt_key(_reverse_domain(F.col("probe.host"))), "probe"),
        domains_df,
    )
    domain_matches_df = domain_matches_df.select(
        "probe", F.explode_outer("matches").alias("domain")
    )

    join_key = F.concat(null_to_empty("domain"), F.lit("/"), "probe.path")
    paths_df = rules.selectExpr(
        "domain || '/' || path AS key", "to_json(decision) AS match"
    )
    path_matches_df = join_prefixes(
        domain_matches_df.select(_salt_key(join_key), "probe"), paths_df
    )

    longest_match = F.try_element_at("matches", F.lit(-1))
    decision = F.from_json(longest_match, rules.schema["decision"].dataType)
    decisions_df = path_matches_df.groupBy("probe").agg(
        F.max(decision).alias("decision")
    )
    return decisions_df.withColumn(
        "repeat", F.expr("explode(sequence(1, probe.n_rows))")
    ).select(
        "probe.page_id",
        "probe.url",
        "probe.host",
        "probe.path",
        "decision.rule",
        F.coalesce("decision.verdict", F.lit(default)).alias("verdict"),
    )


def _reverse_domain(host: Column) -> Column:
    """Reverse the host's labels and append a dot so that prefixes match only whole labels."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _salt_key(key: Column) -> Column:
    """Salt the join key to spread a hot host or path across range partitions.

    The suffix does not affect matching because no rule contains ``#``.
    """
    return F.concat(key, F.lit("#"), F.hex(F.hash("probe"))).alias("key")


def _canonicalize_rules(rules: DataFrame) -> DataFrame:
    """Return one row per ``domain`` and ``path``, with a ``decision`` that sorts by precedence."""
    host = ascii_lower("host").alias("host")
    path = null_to_empty("path").alias("path")
    rules = rules.select("verdict", host, path)
    is_valid = F.col("host").rlike(r"\A[^/?#]+\z") & ~F.col("path").rlike("[?#]")
    grouped = rules.filter(is_valid & F.col("verdict").isin(ALLOW, BLOCK)).groupBy(
        "host", "path"
    )
    decision = F.struct(
        F.length(F.concat("host", "path")).alias("length"),
        F.length("host").alias("host_length"),
        F.concat("host", "path").alias("rule"),
        F.max("verdict").alias("verdict"),
    )
    return grouped.agg(decision.alias("decision")).withColumn(
        "domain", _reverse_domain(F.col("host"))
    )
