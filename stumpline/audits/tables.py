"""Audits of the base tables: what the models count twice, drop in silence or cannot reconcile."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from stumpline.functions.dates import to_local_timestamp, since_epoch
from stumpline.functions.results import (
    COMPLETED,
    TIED,
    margin_size,
    final_result_type,
    extract_win_margin,
    extract_winner,
)
from stumpline.functions.scores import batting_side, is_limited_overs
from stumpline.functions.text import matching_labels, name_key, spelling_key
from stumpline.models.marts import SIDES
from stumpline.models.sides import paired_innings
from stumpline.models.staging import get_latest_match_rows
from stumpline.operators.joins import null_safe_join
from stumpline.schemas import MATCHES
from stumpline.sources.scratch import materialize

# The side that a status, or a remark in brackets, is about: between group 1 and the verb in group 2.
_STATUS_SUBJECT_PATTERN = (
    r"^((?:[^(]*\()?)[^()]+(?:\([^()]*\))?( (?:won|opt to|needs?) )"
)


def find_duplicate_ids(matches: DataFrame) -> DataFrame:
    """The ids with several rows in the match table, and whether copies, moves or missing starts are behind it."""
    return (
        matches.groupBy(*MATCHES.columns)
        .count()
        .groupBy(*MATCHES.key)
        .agg(F.sum("count").alias("rows"), count("*").alias("versions"))
        .groupBy("match_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("versions").alias("versions"),
            count("fetch_date").alias("fetch_dates"),
            F.sum(when(col("fetch_date").isNull(), col("rows")).otherwise(0)).alias(
                "undated_rows"
            ),
        )
        .filter(col("row_count") > 1)
    )


def find_unmatched_ids(staged: DataFrame, scores: DataFrame) -> DataFrame:
    """The ids with ``orphan innings`` but no match, and the completed matches with ``no innings``."""
    is_completed = final_result_type("status", col("matchended")).eqNullSafe(COMPLETED)
    known = staged.select("match_id", "status", is_completed.alias("is_completed"))
    innings = scores.groupBy("match_id").count()
    problem = when(col("is_completed").isNull(), "orphan innings").when(
        col("is_completed") & col("count").isNull(), "no innings"
    )
    return (
        known.join(innings, "match_id", "full")
        .select(
            "match_id",
            problem.alias("problem"),
            coalesce("count", lit(0)).alias("innings_rows"),
            "status",
        )
        .filter(col("problem").isNotNull())
    )


def find_unmapped_cities(staged: DataFrame, geography: DataFrame) -> DataFrame:
    """The city keys that the lookup lacks, with the matches they leave off the map. No city is the empty key."""
    cities = staged.groupBy(coalesce(name_key("city"), lit("")).alias("city_key")).agg(
        count("*").alias("matches"),
        count_distinct("venue_name").alias("venues"),
        count_distinct("city").alias("spellings"),
        F.max("match_date").alias("last_match_date"),
    )
    return cities.join(
        geography.select(col("city").alias("city_key")), "city_key", "left_anti"
    )


def _get_fixture_keys(matches: DataFrame) -> DataFrame:
    """Each match with two teams and a start: its ``teams`` in either order and its starting ``minute``."""
    return (
        get_latest_match_rows(matches)
        .dropna(subset=[*SIDES, "datetimegmt"])
        .select(
            sort_array(array(*map(name_key, SIDES))).alias("teams"),
            since_epoch("MINUTE", to_local_timestamp("datetimegmt")).alias("minute"),
            "match_id",
            "venue_name",
        )
    )


def duplicate_fixture_groups(
    matches: DataFrame, within_minutes: int = 120
) -> DataFrame:
    """Each listing of a duplicated fixture, with the least id of its group as the one to keep.

    Groups are chains of `duplicate_fixtures`, but take one row per listing instead of one per pair.
    The windows see one row per starting minute, however many listings share it.
    """
    listings = materialize(_get_fixture_keys(matches).drop("venue_name"), "listings")
    starts = listings.groupBy("teams", "minute").agg(
        F.min("match_id").alias("least"), count("*").alias("count")
    )
    in_turn = Window.partitionBy("teams").orderBy("minute")
    in_group = Window.partitionBy("teams", "group")
    groups = (
        starts.withColumn("gap", col("minute") - lag("minute").over(in_turn))
        .withColumn("group", count_if(col("gap") > within_minutes).over(in_turn))
        .withColumns(
            {
                "kept_match_id": F.min("least").over(in_group),
                "listings": F.sum("count").over(in_group),
            }
        )
        .filter(col("listings") > 1)
    )
    return null_safe_join(listings, groups, ["teams", "minute"]).select(
        "match_id", "kept_match_id", "listings"
    )


def duplicate_fixtures(matches: DataFrame, within_minutes: int = 120) -> DataFrame:
    """The pairs of ids under which the same two teams start within ``within_minutes`` of each other.

    Listings meet only in their own time slot and the next, so the work follows the duplicates
    found and not the number of times that two teams have played.
    """
    listings = _get_fixture_keys(matches).select(
        "teams",
        floor(col("minute") / (within_minutes + 1)).alias("slot"),
        struct("minute", "match_id", "venue_name").alias("listing"),
    )
    own_and_next_slot = explode(array("slot", col("slot") + 1))
    earlier = listings.withColumn("slot", own_and_next_slot).withColumnRenamed(
        "listing", "a"
    )
    apart = col("b.minute") - col("a.minute")
    pairs = earlier.join(listings.withColumnRenamed("listing", "b"), ["teams", "slot"])
    return pairs.filter((col("a") < col("b")) & (apart <= within_minutes)).select(
        least("a.match_id", "b.match_id").alias("match_id_a"),
        greatest("a.match_id", "b.match_id").alias("match_id_b"),
        apart.cast("int").alias("minutes_apart"),
        (col("a.venue_name") == col("b.venue_name"))
        .eqNullSafe(True)
        .alias("same_venue"),
    )


def find_margin_mismatches(staged: DataFrame, scores: DataFrame) -> DataFrame:
    """Limited-overs wins by a plain number of runs that is not the difference of the two scores."""
    by_plain_runs = staged.filter(
        name_key(extract_win_margin("status")).rlike(r"^won by [0-9]{1,9} runs?\z")
    )
    winners = paired_innings(by_plain_runs, scores).filter(
        is_limited_overs(col("format"))
        & (col("team") == lower(extract_winner("status")))
    )
    return winners.select(
        "match_id",
        col("team").alias("winner"),
        margin_size(extract_win_margin("status")).alias("stated_margin"),
        col("runs").alias("winner_runs"),
        col("opponent_runs").alias("loser_runs"),
    ).filter(col("winner_runs") - col("loser_runs") != col("stated_margin"))


def misread_results(staged: DataFrame) -> DataFrame:
    """The matches whose status the fact model reads wrongly, one row per ``problem``.

    A ``false tie`` is labelled tied only because "tie" or "draw" occurs inside another word. A
    ``stray winner`` is neither of the two sides, as when a super-over winner's name is cut short.
    """
    is_labelled_tied = final_result_type("status", col("matchended")) == TIED
    problems = {
        "false tie": is_labelled_tied
        & ~lower("status").rlike(r"(^|[^a-z])(tied?|drawn?)([^a-z]|$)"),
        "stray winner": ~lower("winner").isin(*map(name_key, SIDES)),
    }
    return staged.withColumn("winner", extract_winner("status")).select(
        "match_id",
        explode(matching_labels(problems)).alias("problem"),
        *SIDES,
        "status",
        "winner"
    )


def uncredited_innings(staged: DataFrame, scores: DataFrame) -> DataFrame:
    """The innings labels that the match cards credit to neither side, with the side they seem to mean."""
    labels = scores.groupBy("match_id", "team_name").agg(
        count("*").alias("innings_rows")
    )
    is_credited = name_key("team_name").isin(*map(name_key, SIDES)).eqNullSafe(True)
    meant = coalesce(
        *(
            when(batting_side("team_name") == name_key(side), col(side))
            for side in SIDES
        )
    )
    return (
        null_safe_join(labels, staged.select("match_id", *SIDES), ["match_id"])
        .filter(~is_credited)
        .select(*labels.columns, meant.alias("likely_team"))
    )


def status_phrases(staged: DataFrame) -> DataFrame:
    """The feed's status vocabulary, with team names and numbers masked, and the result each phrase is read as.

    Both sides' names are masked where they stand as whole words, and so is whatever name stands
    before "won", "opt to" or "need", since a status may call a side by an older name. A new phrase
    for a finished match that is read as ``open`` shows that the result rules need an update.
    """
    phrase = spelling_key("status")
    names = [spelling_key(side) for side in SIDES]
    # Where one name holds the other, the longer must be masked first.
    first_is_longer = length(names[0]) >= length(names[1])
    for name in (
        when(first_is_longer, one).otherwise(other)
        for one, other in (names, reversed(names))
    ):
        whole_name = concat(
            lit(r"(^|[^\p{L}\p{N}])\Q"), name, lit(r"\E($|[^\p{L}\p{N}])")
        )
        phrase = regexp_replace(
            phrase, coalesce(whole_name, lit("(?!)()()")), lit("$1TEAM$2")
        )
    phrase = regexp_replace(
        regexp_replace(phrase, _STATUS_SUBJECT_PATTERN, "$1TEAM$2"), "[0-9]+", "N"
    )
    read_as = coalesce(final_result_type("status", lit(False)), lit("open"))
    return staged.groupBy(phrase.alias("phrase"), read_as.alias("read_as")).agg(
        count("*").alias("matches"),
        count_if("matchended").alias("flagged_ended"),
        F.min("match_date").alias("first_match_date"),
        F.max("match_date").alias("last_match_date"),
    )
