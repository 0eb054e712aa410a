"""Team entity resolution: assign stable ids across spelling and sponsor variants, and disambiguate shared names."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    inline,
    lit,
    md5,
    regexp_extract,
    struct,
    to_json,
    when,
)

from stumpline.functions.scores import batting_side
from stumpline.functions.text import spelling_key
from stumpline.operators.components import connected_components
from stumpline.operators.joins import null_safe_join
from stumpline.operators.near_names import link_names_within_one_edit
from stumpline.sources.scratch import Scratch, materialize

# A name is shared by multiple teams if it appears in two competitions on the same date on at least
# this many days, and no competition accounts for more than this fraction of its matches.
SHARED_NAME_CLASH_DAYS = 2
SHARED_NAME_HOME_SHARE = 0.75
# Maximum ratio of a misspelling's match count to that of the correctly spelled name.
MISSPELLING_SHARE = 0.2


def extract_competition(match_name: Column | str) -> Column:
    """Extract the competition, without its year, from a title such as ``A vs B, Match 3, Harbour Cup 2024``."""
    return spelling_key(regexp_extract(match_name, r"(?s)^.*, ([^,]+?) [0-9]{4}\b", 1))


def team_identities(staged: DataFrame, scores: DataFrame) -> DataFrame:
    """Resolve team names to stable identities, returning one row per match and named side.

    * Names are normalized for case and whitespace.
    * A name is linked to another in its home (most frequent) competition if it is a sponsor-prefixed
      successor or a rare misspelling of that name. If either has no known competition, a shared
      opponent or venue is sufficient. Among multiple candidates, the most frequent is chosen.
    * Names that have played each other are never merged, even transitively.
    * A name used concurrently in several competitions is split into one team per competition. If the
      match title has no competition, the opponent's home competition is used as a fallback.

    ``team_id`` is derived from the team's ``first_name``, so it is stable across later renames.
    ``resolution`` records how the side was resolved, and ``innings_rows`` counts its stored innings.
    """
    appearances = materialize(_get_team_appearances(staged), "appearances")
    profiles = materialize(_build_name_profiles(appearances), "team-names")
    opponents = profiles.select(
        col("name").alias("opponent"), col("home").alias("opponent_home")
    )
    innings_counts = scores.groupBy(
        "match_id", batting_side(spelling_key("team_name")).alias("name")
    ).count()
    resolved = null_safe_join(
        appearances.join(innings_counts, ["match_id", "name"], "left"),
        _cluster_names(profiles, appearances),
        ["name"],
    )

    split_key = when(
        col("is_shared"), coalesce("competition", "opponent_home", lit("unknown"))
    )
    resolution = (
        when(col("is_shared"), "split by competition")
        .when(col("name") != col("first_name"), "linked to first name")
        .otherwise("own name")
    )
    return null_safe_join(resolved, opponents, ["opponent"], "left").select(
        "match_id",
        "side",
        "team_name",
        md5(to_json(array("first_name", split_key))).alias("team_id"),
        "first_name",
        split_key.alias("competition"),
        resolution.alias("resolution"),
        coalesce("count", lit(0)).alias("innings_rows"),
    )


def _get_team_appearances(staged: DataFrame) -> DataFrame:
    side_structs = [
        struct(
            lit(side).alias("side"),
            col(f"team_{side}").alias("team_name"),
            spelling_key(f"team_{side}").alias("name"),
            spelling_key(f"team_{opponent_side}").alias("opponent"),
        )
        for side, opponent_side in ((1, 2), (2, 1))
    ]
    venue_key = concat(
        spelling_key("venue_name"), lit("\n"), coalesce(spelling_key("city"), lit(""))
    )
    context_cols = extract_competition("match_name").alias(
        "competition"
    ), venue_key.alias("venue")
    appearances = staged.select(
        "match_id", "match_date", *context_cols, inline(array(*side_structs))
    )
    return appearances.filter(col("name").isNotNull())


def _build_name_profiles(appearances: DataFrame) -> DataFrame:
    """Return each name's match count, first and last dates, ``home`` competition and ``is_shared`` flag."""
    competition_matches = when(col("competition").isNotNull(), col("matches"))
    name_stats = (
        appearances.groupBy("name", "competition")
        .agg(
            F.count("*").alias("matches"),
            F.min("match_date").alias("first"),
            F.max("match_date").alias("last"),
        )
        .groupBy("name")
        .agg(
            F.sum("matches").alias("matches"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max(struct(competition_matches, "competition"))["competition"].alias(
                "home"
            ),
            (F.max(competition_matches) / F.sum(competition_matches)).alias(
                "home_share"
            ),
        )
    )
    conflict_counts = (
        appearances.filter(col("match_date").isNotNull())
        .groupBy("name", "match_date")
        .agg((F.min("competition") != F.max("competition")).alias("clash"))
        .groupBy("name")
        .agg(count_if("clash").alias("clash_days"))
    )
    is_shared = (col("clash_days") >= SHARED_NAME_CLASH_DAYS) & (
        col("home_share") <= SHARED_NAME_HOME_SHARE
    )
    profiles = name_stats.join(conflict_counts, "name", "left").withColumn(
        "is_shared", is_shared.eqNullSafe(True)
    )
    return profiles.drop("home_share", "clash_days")


def _cluster_names(profiles: DataFrame, appearances: DataFrame) -> DataFrame:
    """Cluster linked names, returning each name's ``is_shared`` flag and its cluster's ``first_name``."""
    clusters = _cluster_excluding_opponents(
        _find_best_name_links(profiles.filter(~col("is_shared")), appearances),
        appearances,
    )
    members = profiles.join(clusters, "name", "left").withColumn(
        "family", coalesce("family", "name")
    )
    sort_key = struct(col("first").isNull(), "first", -col("matches"), "name")
    canonical_names = members.groupBy("family").agg(
        F.min(sort_key)["name"].alias("first_name")
    )
    return null_safe_join(members, canonical_names, ["family"]).select(
        "name", "is_shared", "first_name"
    )


def _find_best_name_links(profiles: DataFrame, appearances: DataFrame) -> DataFrame:
    """Return each likely alias (``name``) with its own ``matches`` count and best candidate (``near_name``)."""
    without_first_word = regexp_extract("name", r"^\S+ (\S+ .+)", 1)
    sponsor_links = profiles.select(
        "name", without_first_word.alias("near_name"), lit(True).alias("sponsored")
    )
    scoped_profiles = profiles.withColumn(
        "scope", explode(array_compact(array("home", lit(""))))
    )
    misspelling_links = link_names_within_one_edit(
        scoped_profiles, ["scope"], "name", weight="matches"
    ).drop("scope")
    candidates = sponsor_links.unionByName(
        misspelling_links.withColumn("sponsored", lit(False))
    )

    name_stats = profiles.select("name", struct("matches", "first", "last", "home"))
    is_successor = ~(col("this.first") < col("near.last")).eqNullSafe(True)
    is_rare = col("this.matches") <= MISSPELLING_SHARE * col("near.matches")
    plausible_links = (
        candidates.join(name_stats.toDF("name", "this"), "name")
        .join(name_stats.toDF("near_name", "near"), "near_name")
        .filter(when(col("sponsored"), is_successor).otherwise(is_rare))
        .withColumn("same_home", col("this.home") == col("near.home"))
    )
    plausible_links = materialize(plausible_links, "plausible-links")

    contexts = appearances.select(
        "name", explode(array("opponent", "venue")).alias("company")
    )
    unknown_home_links = plausible_links.filter(col("same_home").isNull()).join(
        contexts, "name"
    )
    shared_context_links = unknown_home_links.join(
        contexts.toDF("near_name", "company").distinct(),
        ["near_name", "company"],
        "left_semi",
    )
    best_candidate = F.min(struct(-col("near.matches"), "near_name"))[
        "near_name"
    ].alias("near_name")
    accepted_links = plausible_links.filter("same_home").unionByName(
        shared_context_links.drop("company")
    )
    return accepted_links.groupBy("name", "this.matches").agg(best_candidate)


def _cluster_excluding_opponents(links: DataFrame, appearances: DataFrame) -> DataFrame:
    """Assign each linked ``name`` to a cluster (``family``) in which no two names have played each other.

    Each iteration removes the link of the less frequent name in every conflicting pair. A name has
    only one outgoing link, so a pair is guaranteed to be separated once both links are removed.
    """
    with Scratch(links.sparkSession) as scratch:
        for iteration in count():
            links = scratch.save(links, f"links-{iteration}")
            clusters = connected_components(links.select("name", "near_name")).toDF(
                "name", "family"
            )
            conflicts = appearances.join(clusters, "name").join(
                clusters.toDF("opponent", "family"), ["opponent", "family"]
            )
            pairs = conflicts.filter(col("name") < col("opponent")).select(
                array("name", "opponent").alias("pair")
            )
            conflicting_links = (
                pairs.distinct().withColumn("name", explode("pair")).join(links, "name")
            )
            names_to_unlink = conflicting_links.groupBy("pair").agg(
                F.min(struct("matches", "name"))["name"].alias("name")
            )
            if names_to_unlink.isEmpty():
                return clusters
            links = links.join(names_to_unlink, "name", "left_anti")
