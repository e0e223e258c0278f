"""Change data capture and version history for facts across runs.

Each run is a full snapshot of a source, in which values may be revised, added or withdrawn. An indicator's
*timeline* consists of the runs that delivered data for it, so a run that skips the indicator withdraws nothing.
Duplicate keys within a run resolve to the maximum value.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.numeric import table_checksum, percent_gap
from plumbline.functions.periods import ERAS, Eras
from plumbline.operators.align import is_valid_observation
from plumbline.runtime import (
    materialise_lookup,
    join_lookup,
    materialise,
    repartition_by_keys,
)
from plumbline.schemas import FACT_COLUMNS, FACT_KEY

_INDICATOR_KEY = ["source", "indicator"]
_SERIES_KEY = [*_INDICATOR_KEY, "country_iso3"]
DELIVERY_KEY = [*_INDICATOR_KEY, "run_date"]


def merge_facts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert `incoming` into `stored`, returning one fact per key with its merge `action`.

    'insert' and 'update' take the incoming row; 'unchanged' and 'kept' take the stored row. Only valid observations
    are merged. Each side is deduplicated by maximum value, with ties broken by the latest `ingested_at`.
    """
    order_cols = ["value", "ingested_at"]
    payload = F.struct(
        *order_cols,
        *(name for name in FACT_COLUMNS if name not in FACT_KEY + order_cols),
    )
    old, new = F.col("old"), F.col("new")
    merge_inputs = [
        df.filter(is_valid_observation()).select(*FACT_KEY, payload.alias(side))
        for side, df in (("old", stored), ("new", incoming))
    ]
    action = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "kept")
        .when(old["value"] == new["value"], "unchanged")
        .otherwise("update")
    )
    return (
        merge_inputs[0]
        .unionByName(merge_inputs[1], allowMissingColumns=True)
        .groupBy(*FACT_KEY)
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .withColumn("action", action)
        .withColumn(
            "winner",
            F.when(F.col("action").isin("insert", "update"), new).otherwise(old),
        )
        .select(*FACT_KEY, "winner.*", "action")
        .select(*FACT_COLUMNS, "action")
    )


def get_merge_rejects(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the invalid rows that `merge_facts` excludes, with the `side` they came from."""
    rejects = [
        df.filter(~is_valid_observation()).select(
            *FACT_COLUMNS, F.lit(side).alias("side")
        )
        for side, df in (("stored", stored), ("incoming", incoming))
    ]
    return rejects[0].unionByName(rejects[1])


def get_latest_values(facts_by_run: DataFrame) -> DataFrame:
    """Return each key's value from the latest run that contains it. This operation is idempotent."""
    latest = F.max(F.struct("run_date", "value")).alias("newest")
    latest_by_key = (
        facts_by_run.filter(is_valid_observation()).groupBy(*FACT_KEY).agg(latest)
    )
    return latest_by_key.select(*FACT_KEY, "newest.value", "newest.run_date")


def change_feed(facts_by_run: DataFrame) -> DataFrame:
    """Return one row per key and run in which the key was 'added', 'revised' or 'withdrawn'.

    An indicator's first run produces no changes.
    """
    change_type = (
        F.when(F.isnull("old_value"), "added")
        .when(F.isnull("new_value"), "withdrawn")
        .otherwise("revised")
    )
    return (
        _detect_changes(
            _explode_old_and_new_values(_partition_by_series(facts_by_run)).filter(
                F.isnotnull("previous_run")
            ),
            "previous_run",
        )
        .withColumn("change", change_type)
        .select(
            "run_date", *FACT_KEY, "previous_run", "change", "old_value", "new_value"
        )
    )


def version_history(facts_by_run: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each key's values, with `valid_from` inclusive and `valid_to` exclusive."""
    return _build_versions(
        _detect_changes(_explode_old_and_new_values(_partition_by_series(facts_by_run)))
    )


def fingerprint_deliveries(facts_by_run: DataFrame) -> DataFrame:
    """Return a `content` checksum for each delivery (one indicator in one run)."""
    by_delivery = facts_by_run.filter(is_valid_observation()).groupBy(*DELIVERY_KEY)
    return by_delivery.agg(
        table_checksum("country_iso3", "year", "value").alias("content")
    )


def extend_history(
    history: DataFrame, recorded_deliveries: DataFrame, facts_by_run: DataFrame
) -> DataFrame:
    """Incrementally add runs to the `version_history` of `recorded_deliveries`. The result equals a full rebuild.

    Recorded runs do not need to be re-read. If a run arrives late or is redelivered with different content, their
    facts are reconstructed from the history, and only the affected indicators are rebuilt.
    """
    incoming_deliveries = materialise_lookup(
        facts_by_run.filter(is_valid_observation()).select(*DELIVERY_KEY).distinct()
    )
    # An interrupted job can leave the history one update ahead of the recorded deliveries.
    history_deliveries = history.select(
        *_INDICATOR_KEY, F.explode(F.array("valid_from", "valid_to")).alias("run_date")
    ).dropna()
    known_deliveries = materialise(
        recorded_deliveries.select(*DELIVERY_KEY).union(history_deliveries).distinct()
    )
    latest_runs = known_deliveries.groupBy(*_INDICATOR_KEY).agg(
        F.max("run_date").alias("newest")
    )
    late_deliveries = incoming_deliveries.join(latest_runs, _INDICATOR_KEY).filter(
        F.col("run_date") <= F.col("newest")
    )
    affected_indicators = materialise_lookup(
        late_deliveries.select(*_INDICATOR_KEY).distinct()
    )

    run_date = F.col("run_date")
    replayed = (
        history.join(affected_indicators, _INDICATOR_KEY, "left_semi")
        .join(
            known_deliveries.join(incoming_deliveries, DELIVERY_KEY, "left_anti"),
            _INDICATOR_KEY,
        )
        .filter(
            (run_date >= F.col("valid_from"))
            & (F.isnull("valid_to") | (run_date < F.col("valid_to")))
        )
        .select(*FACT_KEY, "run_date", "value")
    )
    affected_facts = replayed.unionByName(
        facts_by_run.join(affected_indicators, _INDICATOR_KEY, "left_semi").select(
            *replayed.columns
        )
    )
    unaffected_inputs = (
        df.join(affected_indicators, _INDICATOR_KEY, "left_anti")
        for df in (history, facts_by_run)
    )
    return _append_runs_to_history(*unaffected_inputs).unionByName(
        version_history(materialise(affected_facts))
    )


def get_staged_rows_as_of(staged_rows: DataFrame, as_of_date: str) -> DataFrame:
    """Return each indicator's staged rows from its latest run on or before `as_of_date`.

    All rows for an indicator come from the same run.
    """
    eligible_rows = staged_rows.filter(F.col("run_date") <= as_of_date)
    runs = eligible_rows.select("indicator", "run_date").distinct()
    latest_runs = runs.groupBy("indicator").agg(F.max("run_date").alias("run_date"))
    return eligible_rows.join(
        materialise_lookup(latest_runs), ["indicator", "run_date"], "left_semi"
    )


def summarise_revisions_by_era(
    who_facts_by_run: DataFrame, eras: Eras = ERAS
) -> DataFrame:
    """Summarise how much estimates were revised between their first and last runs, per indicator and era."""
    # Negate the value so that min() picks the maximum among duplicates in the earliest run.
    earliest = F.min(F.struct("run_date", (-F.col("value")).alias("negated")))
    latest = F.max(F.struct("run_date", "value"))
    first_value = -F.col("earliest.negated")
    last_value = F.col("latest.value")
    abs_revision_pct = F.abs(percent_gap(last_value, first_value))
    return (
        who_facts_by_run.filter(is_valid_observation())
        .groupBy("indicator", "country_iso3", "year")
        .agg(earliest.alias("earliest"), latest.alias("latest"))
        .filter(F.col("earliest.run_date") < F.col("latest.run_date"))
        .groupBy("indicator", eras.label("year"))
        .agg(
            F.count("*").alias("n_figures"),
            F.count_if(last_value != first_value).alias("n_revised"),
            F.avg(abs_revision_pct).alias("mean_abs_pct"),
            F.max(abs_revision_pct).alias("max_abs_pct"),
        )
    )


def _append_runs_to_history(history: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Append new runs to a history. Each must be later than all of its indicator's runs in the history."""
    timeline, n_new_facts = _build_run_timeline(new_facts)
    n_versions = history.count()
    # Open versions are the baseline for each indicator's first new run.
    open_versions = join_lookup(
        history.filter(F.isnull("valid_to")),
        timeline.filter(F.isnull("previous_run")),
        _INDICATOR_KEY,
        n_versions,
    ).selectExpr(*FACT_KEY, "run_date", "value AS old_value")
    recorded_changes = history.selectExpr(
        *FACT_KEY,
        "stack(2, valid_from, NULL, value, valid_to, value, NULL) AS (run_date, old_value, new_value)",
    )
    values = (
        _explode_old_and_new_values(
            _add_adjacent_runs(new_facts, timeline, n_new_facts)
        )
        .unionByName(open_versions, allowMissingColumns=True)
        .unionByName(recorded_changes, allowMissingColumns=True)
    )
    return _build_versions(
        _detect_changes(
            repartition_by_keys(values, _SERIES_KEY, n_versions + n_new_facts)
        )
    )


def _build_run_timeline(facts_by_run: DataFrame) -> tuple[DataFrame, int]:
    """Return each indicator's runs with their `previous_run` and `next_run`, and the number of valid observations."""
    run_window = Window.partitionBy(*_INDICATOR_KEY).orderBy("run_date")
    adjacent_runs = {
        "previous_run": F.lag("run_date").over(run_window),
        "next_run": F.lead("run_date").over(run_window),
    }
    runs = materialise(
        facts_by_run.filter(is_valid_observation())
        .groupBy(*DELIVERY_KEY)
        .count()
        .withColumns(adjacent_runs)
    )
    return runs.drop("count"), runs.agg(F.sum("count")).first()[0] or 0


def _add_adjacent_runs(
    facts_by_run: DataFrame, timeline: DataFrame, n_rows: int
) -> DataFrame:
    """Add `previous_run` and `next_run` from the timeline to each valid observation."""
    return join_lookup(
        facts_by_run.filter(is_valid_observation()),
        timeline,
        DELIVERY_KEY,
        n_rows,
        "left",
    )


def _partition_by_series(facts_by_run: DataFrame) -> DataFrame:
    """Add adjacent runs to the valid observations and repartition them by series key into small partitions.

    Change detection and versioning then need no further shuffle.
    """
    timeline, n_rows = _build_run_timeline(facts_by_run)
    return repartition_by_keys(
        _add_adjacent_runs(facts_by_run, timeline, n_rows), _SERIES_KEY, n_rows
    )


def _explode_old_and_new_values(observations: DataFrame) -> DataFrame:
    """Emit each observation twice: as the new value of its own run and as the old value of the next run."""
    return observations.selectExpr(
        *FACT_KEY,
        """stack(2, run_date, previous_run, NULL, value, next_run, run_date, value, NULL)
           AS (run_date, previous_run, old_value, new_value)""",
    )


def _detect_changes(values: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Pair the old and new value for each key and run in a single aggregation, keeping rows where they differ."""
    return (
        values.filter(F.isnotnull("run_date"))
        .groupBy(*FACT_KEY, "run_date", *extra_group_cols)
        .agg(
            F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value")
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def _build_versions(changes: DataFrame) -> DataFrame:
    """Convert changes to versions. Each change closes the key's open version; a non-null new value opens the next."""
    run_window = Window.partitionBy(*FACT_KEY).orderBy("run_date")
    return changes.select(
        *FACT_KEY,
        F.count("new_value").over(run_window).cast("int").alias("version"),
        F.col("new_value").alias("value"),
        F.col("run_date").alias("valid_from"),
        F.lead("run_date").over(run_window).alias("valid_to"),
    ).filter(F.isnotnull("value"))
