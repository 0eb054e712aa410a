"""Data quality audits of a dataset's feeds, staged loads and base tables."""

from pyspark.sql import DataFrame, SparkSession

from stumpline.audits import feeds, loads, tables
from stumpline.models.feed import poll_validation_results
from stumpline.models.sightings import extract_observations
from stumpline.queries.workspace import union_table_reports, load_staged_matches
from stumpline.schemas import MATCHES
from stumpline.sources.dataset import STAGED_NAMES, Dataset


def overlong_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find staged values that exceed the base tables' column length limits."""
    data = Dataset(spark, sf_dir)
    return union_table_reports(
        lambda spec: loads.find_length_violations(data.staged(spec), spec), STAGED_NAMES
    )


def merge_key_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find merge keys with conflicting rows within a single staged day."""
    data = Dataset(spark, sf_dir)
    return union_table_reports(
        lambda spec: loads.find_key_conflicts(data.staged(spec), spec), STAGED_NAMES
    )


def merge_change_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rejected, inserted, updated and unchanged rows per staged day and base table."""
    data = Dataset(spark, sf_dir)
    return union_table_reports(
        lambda spec: loads.count_merge_changes(data.base(spec), data.staged(spec), spec)
    )


def rescheduled_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find changes to match start times between staged days."""
    return loads.find_rescheduled_matches(Dataset(spark, sf_dir).staged(MATCHES))


def repeated_match_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate IDs in the base match table, with the cause of each."""
    return tables.find_duplicate_ids(Dataset(spark, sf_dir).matches)


def unmatched_scores_and_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find innings without a match, and completed matches without innings."""
    return tables.find_unmatched_ids(
        load_staged_matches(spark, sf_dir), Dataset(spark, sf_dir).scores
    )


def unmapped_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find cities missing from the geography lookup table."""
    return tables.find_unmapped_cities(
        load_staged_matches(spark, sf_dir), Dataset(spark, sf_dir).geography
    )


def duplicate_fixtures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find fixtures listed under two match IDs."""
    return tables.duplicate_fixtures(Dataset(spark, sf_dir).matches)


def duplicate_fixture_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map every ID of a duplicated fixture to its canonical ID."""
    return tables.duplicate_fixture_groups(Dataset(spark, sf_dir).matches)


def margin_score_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find wins by runs whose margin is inconsistent with the stored scores."""
    return tables.find_margin_mismatches(
        load_staged_matches(spark, sf_dir), Dataset(spark, sf_dir).scores
    )


def misread_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find matches misclassified as tied, or whose parsed winner is neither team."""
    return tables.misread_results(load_staged_matches(spark, sf_dir))


def uncredited_innings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find innings missing from the match cards because their label cannot be attributed to a team."""
    return tables.uncredited_innings(
        load_staged_matches(spark, sf_dir), Dataset(spark, sf_dir).scores
    )


def status_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the status text templates, with the parsed result for each."""
    return tables.status_phrases(load_staged_matches(spark, sf_dir))


def innings_order_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find innings whose alphabetically assigned number differs from the actual batting order."""
    return feeds.find_misnumbered_innings(
        extract_observations(Dataset(spark, sf_dir).polls)
    )


def feed_health_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each feed's daily polls, failures, late arrivals and longest gap without valid data."""
    return feeds.summarize_daily_health(
        poll_validation_results(Dataset(spark, sf_dir).polls)
    )


def feed_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find periods of consecutive failed polls for each feed."""
    return feeds.find_outages(poll_validation_results(Dataset(spark, sf_dir).polls))


def feed_field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the fields and JSON types in each day's raw documents."""
    return feeds.profile_fields(Dataset(spark, sf_dir).documents)
