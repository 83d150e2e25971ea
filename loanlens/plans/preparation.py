"""Feature preparation: clean the applicant table, attach the credit rollups,
encode categories, drop sparse columns, impute medians and scale the columns
with many distinct values.

``prepare_features`` fits the whole chain and returns the model-ready table
with its :class:`FeatureState`; ``FeatureState.apply`` replays a saved fit on
new applicants without refitting. Step order matters and is fixed:

clean -> join rollups -> one-hot encode -> drop sparse -> impute -> scale.

Fits collect only per-column statistics (one row per column or category
level); transforms are single projections with literal values.
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import credit
from loanlens.functions.columns import col, equals_flag, null_flag, safe_ratio
from loanlens.operators import preprocess as PP
from loanlens.operators import rollup as R
from loanlens.operators.ordered import number_in_order
from loanlens.session import new_work_dir, store
from loanlens.sources.csv import scan_csv, sink_csv
from loanlens.sources.tables import CreditTables

CLEAN_ADDED = ("DAYS_EMPLOYED_ANOM", "YEARS_EMPLOYED", "CREDIT_INCOME_RATIO", "ANNUITY_INCOME_RATIO",
               "CREDIT_PER_PERSON", "EXT_SOURCE_1_IS_NULL", "EXT_SOURCE_2_IS_NULL", "EXT_SOURCE_3_IS_NULL")
CLEAN_COLUMNS = (credit.APP_KEY, "DAYS_EMPLOYED", "DAYS_EMPLOYED_ANOM", "YEARS_EMPLOYED",
                 "CREDIT_INCOME_RATIO", "ANNUITY_INCOME_RATIO", "CREDIT_PER_PERSON",
                 "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3",
                 "EXT_SOURCE_1_IS_NULL", "EXT_SOURCE_2_IS_NULL", "EXT_SOURCE_3_IS_NULL")
ID_AND_LABEL = (credit.APP_KEY, credit.LABEL)


# --- Cleaning ---------------------------------------------------------------

def sentinel_columns(days=None, value: int = credit.EMPLOYMENT_SENTINEL) -> dict:
    """Flag, cleaned days and years for an employment-days column."""
    days = col("DAYS_EMPLOYED") if days is None else days
    cleaned = F.nullif(days, F.lit(value))
    return {"DAYS_EMPLOYED_ANOM": equals_flag(days, value),
            "DAYS_EMPLOYED": cleaned,
            "YEARS_EMPLOYED": cleaned / F.lit(credit.DAYS_PER_YEAR)}


def ratio_columns(ratios=credit.RATIOS) -> dict:
    return {out: safe_ratio(col(num), col(den)) for out, (num, den) in ratios.items()}


def clean_applicants(app: DataFrame, ext_medians: dict[str, float | None]) -> DataFrame:
    """All applicant columns, cleaned, plus the eight derived columns.

    The sentinel flag is taken before the sentinel becomes null; missing-score
    flags are taken before the scores are filled with ``ext_medians``.
    """
    sentinel = sentinel_columns()
    ratios = ratio_columns()
    out = []
    for f in app.schema.fields:
        if f.name == "DAYS_EMPLOYED":
            out.append(sentinel["DAYS_EMPLOYED"].alias(f.name))
        elif f.name in ext_medians and ext_medians[f.name] is not None:
            out.append(F.coalesce(col(f.name), F.lit(float(ext_medians[f.name]))).alias(f.name))
        else:
            out.append(col(f.name))
    added = [sentinel["DAYS_EMPLOYED_ANOM"].alias("DAYS_EMPLOYED_ANOM"),
             sentinel["YEARS_EMPLOYED"].alias("YEARS_EMPLOYED"),
             *[ratios[k].alias(k) for k in credit.RATIOS],
             *[null_flag(col(c)).alias(f"{c}_IS_NULL") for c in credit.EXT_SOURCES]]
    return app.select(*out, *added)


def fit_ext_medians(app: DataFrame) -> dict[str, float | None]:
    return PP.exact_medians(app, list(credit.EXT_SOURCES))


def clean_application(app: DataFrame) -> DataFrame:
    """Cleaned employment days, ratios, missing-score flags and filled scores."""
    return clean_applicants(app, fit_ext_medians(app)).select(*CLEAN_COLUMNS)


# --- Fitted feature state -----------------------------------------------------

@dataclass(frozen=True)
class Feature:
    position: int
    feature: str               # exact name: {column}_{level} for an indicator
    fill_value: float | None
    scaled: bool
    mean: float | None
    std: float | None
    source: str | None = None  # the string column of an indicator
    level: str | None = None   # its level
    column: str | None = None  # physical column name in the wide table


def physical_names(names: list[str]) -> list[str]:
    """Column names for the wide table, unique even when letter case is ignored.

    Spark resolves names case-insensitively, while category levels such as
    ``Higher education`` and ``higher education`` are distinct features. A name
    that collides with an earlier one keeps its text plus ``#position``.
    """
    seen: set[str] = set()
    out = []
    for i, n in enumerate(names):
        name = n if n.lower() not in seen else f"{n}#{i}"
        seen.add(name.lower())
        out.append(name)
    return out


def slotted(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Rename every column to a positional slot; returns the frame and exact-name -> slot.

    Renaming by position works even when two names differ only by case.
    """
    slots = [f"_s{i}" for i in range(len(df.columns))]
    mapping: dict[str, str] = {}
    for name, slot in zip(df.columns, slots):
        mapping.setdefault(name, slot)
    return df.toDF(*slots), mapping


@dataclass(frozen=True)
class FeatureState:
    """Everything needed to rebuild the feature table for new applicants."""

    ext_medians: dict
    features: tuple

    @property
    def names(self) -> list[str]:
        return [f.feature for f in self.features]

    def levels(self) -> dict[str, list[str]]:
        out: dict[str, list[str]] = {}
        for f in self.features:
            if f.source is not None:
                out.setdefault(f.source, []).append(f.level)
        return out

    def to_rows(self) -> list[tuple]:
        rows = [("clean_fill", -1, name, None, None, value, False, None, None)
                for name, value in sorted(self.ext_medians.items())]
        rows = [r + (None,) for r in rows]
        rows += [("feature", f.position, f.feature, f.source, f.level, f.fill_value, f.scaled, f.mean, f.std,
                  f.column) for f in self.features]
        return rows

    SCHEMA = ("kind string, position int, feature string, source string, level string, "
              "fill_value double, scaled boolean, mean double, std double, column string")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.to_rows(), self.SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.mode("errorifexists").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FeatureState":
        rows = spark.read.parquet(path).collect()
        ext = {r.feature: r.fill_value for r in rows if r.kind == "clean_fill"}
        feats = sorted((Feature(r.position, r.feature, r.fill_value, r.scaled, r.mean, r.std, r.source, r.level,
                                r.column) for r in rows if r.kind == "feature"), key=lambda f: f.position)
        return FeatureState(ext, tuple(feats))

    def apply(self, encoded: DataFrame) -> DataFrame:
        """Impute and scale an encoded table: id, label (if present), then the features.

        Features are found by exact name; one missing from ``encoded`` (an
        unseen category level) is filled like any null.
        """
        slots, where = slotted(encoded)
        keep = [F.col(where[c]).alias(c) for c in ID_AND_LABEL if c in where]
        exprs = []
        for f in self.features:
            v = F.col(where[f.feature]).cast("double") if f.feature in where else F.lit(None).cast("double")
            if f.fill_value is not None:
                v = F.coalesce(v, F.lit(float(f.fill_value)))
            if f.scaled:
                v = (v - F.lit(float(f.mean))) / F.lit(float(f.std))
            exprs.append(v.alias(f.column))
        return slots.select(*keep, *exprs)

    def transform(self, app: DataFrame, bureau: DataFrame, balance: DataFrame, prev: DataFrame) -> DataFrame:
        """Replay the fitted preparation on raw tables (no statistic is refitted)."""
        joined = joined_features(app, bureau, balance, prev, self.ext_medians)
        return self.apply(PP.one_hot_encode(joined, self.levels()))


def joined_features(app: DataFrame, bureau: DataFrame, balance: DataFrame, prev: DataFrame,
                    ext_medians: dict) -> DataFrame:
    """Cleaned applicants with both rollups attached (nulls where there is no history)."""
    clean = clean_applicants(app, ext_medians)
    with_bureau = R.attach(clean, R.bureau_features(bureau, balance))
    return R.attach(with_bureau, R.previous_features(prev))


def fit_feature_state(joined: DataFrame, levels: dict[str, dict[str, int]],
                      filled_first: tuple = credit.EXT_SOURCES,
                      sparse_threshold: float = credit.SPARSE_THRESHOLD,
                      continuous_above: int = credit.CONTINUOUS_ABOVE) -> FeatureState:
    """Fit cleaning fills, pruning, imputation and scaling in one profile pass.

    ``joined`` holds the columns of ``filled_first`` (the external scores) as
    read, not yet filled. Their exact median is the cleaning fill; and since
    filling a column with its own median keeps that median, adds the median as
    at most one new value and leaves no null, the same pass gives every
    statistic the later steps need: null shares (zero for a filled column),
    fill values, distinct counts after filling, means and deviations.

    ``levels`` gives the rows per level of each encoded column, from which the
    statistics of its flags follow without another look at the table.
    """
    slots, where = slotted(joined)
    numbers = [c for c in joined.columns if c not in ID_AND_LABEL and c not in levels]
    found = {r[PP.NAME]: r.asDict() for r in PP.numeric_profile(slots, [where[c] for c in numbers]).collect()}
    prof = {c: found[where[c]] for c in numbers}
    rows = next(iter(found.values()))["rows"] if found else joined.count()
    flag_source = {PP.flag_name(c, lv): (c, lv) for c in levels for lv in levels[c]}
    names = [*numbers, *flag_source]
    for name, (c, lv) in flag_source.items():
        prof.setdefault(name, PP.flag_profile(rows, levels[c][lv]))
    ext = {c: prof[c]["median"] for c in filled_first if c in prof}

    def null_share(c: str) -> float:
        p = prof[c]
        if c in ext and ext[c] is not None:
            return 0.0
        return p["nulls"] / p["rows"] if p["rows"] else 0.0

    kept = [c for c in names if not null_share(c) > sparse_threshold]
    columns = physical_names(kept)
    feats = []
    for i, name in enumerate(kept):
        p = prof[name]
        scaled = p["filled_distinct"] > continuous_above
        std = p["std"] if p["std"] else 1.0
        src, lv = flag_source.get(name, (None, None))
        feats.append(Feature(i, name, p["median"], bool(scaled),
                             p["mean"] if scaled else None, std if scaled else None, src, lv, columns[i]))
    return FeatureState(ext, tuple(feats))


def prepare_features(app: DataFrame, bureau: DataFrame, balance: DataFrame, prev: DataFrame) -> tuple[DataFrame, FeatureState]:
    """Fit the full preparation; returns the wide table (id, label, features) and its state.

    The joined table is stored once, since the fits and the final projection
    read it; each fit reads only its columns.
    """
    joined = store(joined_features(app, bureau, balance, prev, {}), "joined-features")
    levels = PP.level_counts(joined, PP.string_columns(joined, ID_AND_LABEL))
    state = fit_feature_state(joined, levels)
    return state.apply(PP.one_hot_encode(joined, levels)), state


def to_long(wide: DataFrame, state: FeatureState) -> DataFrame:
    """One row per applicant and feature (exact name), its value and whether it was scaled."""
    long = wide.unpivot(list(ID_AND_LABEL), [col(f.column).cast("double") for f in state.features],
                        "feature", "value")
    renamed = {f.column: f.feature for f in state.features if f.column != f.feature}
    name = col("feature")
    if renamed:
        lookup = F.create_map(*[F.lit(x) for kv in renamed.items() for x in kv])
        name = F.coalesce(F.element_at(lookup, col("feature")), col("feature"))
    scaled = [f.feature for f in state.features if f.scaled]
    return long.select(*ID_AND_LABEL, name.alias("feature"), "value").withColumn(
        "scaled", col("feature").isin(scaled))


# --- Jobs ---------------------------------------------------------------------

def employment_sentinel_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the not-employed sentinel, null it, and express employment in years."""
    app = CreditTables(spark, data_dir).application
    s = sentinel_columns()
    return app.select(credit.APP_KEY, s["DAYS_EMPLOYED"].alias("DAYS_EMPLOYED"),
                      s["DAYS_EMPLOYED_ANOM"].alias("DAYS_EMPLOYED_ANOM"),
                      s["YEARS_EMPLOYED"].alias("YEARS_EMPLOYED"))


def ratio_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit-to-income, annuity-to-income and credit per family member."""
    app = CreditTables(spark, data_dir).application
    ratios = ratio_columns()
    return app.select(credit.APP_KEY, *[ratios[k].alias(k) for k in credit.RATIOS])


def missing_indicators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which external scores are missing, before any filling."""
    app = CreditTables(spark, data_dir).application
    return app.select(credit.APP_KEY, *[null_flag(col(c)).alias(f"{c}_IS_NULL") for c in credit.EXT_SOURCES])


def clean_application_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned applicant table with derived columns and filled scores."""
    return clean_application(CreditTables(spark, data_dir).application)


def _model_columns(app: DataFrame) -> list[str]:
    return PP.numeric_columns(app, ID_AND_LABEL)


def median_fill_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of every numeric applicant column, used to fill its nulls."""
    app = CreditTables(spark, data_dir).application
    return PP.numeric_profile(app, _model_columns(app)).select(PP.NAME, "values", "median")


def sparse_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share of every applicant column and whether it is dropped as sparse."""
    app = CreditTables(spark, data_dir).application
    cols = [c for c in app.columns if c not in ID_AND_LABEL]
    return (PP.null_shares(app, cols)
            .select(PP.NAME, "null_share", (col("null_share") > credit.SPARSE_THRESHOLD).alias("dropped")))


def continuous_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values after median filling, and whether the column gets scaled."""
    app = CreditTables(spark, data_dir).application
    return (PP.numeric_profile(app, _model_columns(app))
            .select(PP.NAME, col("filled_distinct").alias("distinct_values"),
                    (col("filled_distinct") > credit.CONTINUOUS_ABOVE).alias("scaled")))


def scaler_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation (0 reported as 1) of each continuous column."""
    app = CreditTables(spark, data_dir).application
    return (PP.numeric_profile(app, _model_columns(app))
            .where(col("filled_distinct") > credit.CONTINUOUS_ABOVE)
            .select(PP.NAME, "mean", F.when(col("std") == 0, F.lit(1.0)).otherwise(col("std")).alias("std")))


def one_hot_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every indicator column that encoding creates, with its row count and position.

    Positions follow the columns' table order, then levels in byte order. The levels of a
    column are numbered on their own and shifted by the levels of the columns before it.
    """
    app = CreditTables(spark, data_dir).application
    strings = PP.string_columns(app, ID_AND_LABEL)
    levels = number_in_order(PP.category_levels(app, strings), PP.NAME, [col("level")], "number")
    sizes = {r[PP.NAME]: r["count"] for r in levels.groupBy(PP.NAME).count().collect()}
    first = F.lit(0)
    for i, c in enumerate(strings):
        first = F.when(col(PP.NAME) == F.lit(c), F.lit(sum(sizes.get(b, 0) for b in strings[:i]))).otherwise(first)
    return levels.select(PP.NAME, "level", F.concat(col(PP.NAME), F.lit("_"), col("level")).alias("flag_column"),
                         "rows", (first + col("number") - 1).cast("int").alias("position"))


def one_hot_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The applicant table with every string column replaced by 0/1 level flags.

    A flag whose name equals an earlier one when letter case is ignored gets a
    ``#position`` suffix, so that the result can be written and selected.
    """
    app = CreditTables(spark, data_dir).application
    strings = PP.string_columns(app, ID_AND_LABEL)
    encoded = PP.one_hot_encode(app, PP.collect_levels(app, strings))
    return encoded.toDF(*physical_names(encoded.columns))


def export_feature_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned applicants as CSV with a header and read them back."""
    out = new_work_dir(spark, "clean-application-csv")
    clean = clean_application(CreditTables(spark, data_dir).application)
    sink_csv(clean, out, mode="overwrite")
    return scan_csv(spark, out)


def prepare_feature_table(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, FeatureState]:
    """Fit and write the feature table (Parquet and CSV) and its state below ``out_dir``."""
    t = CreditTables(spark, data_dir)
    wide, state = prepare_features(t.application, t.bureau, t.bureau_balance, t.previous)
    wide.write.mode("errorifexists").parquet(f"{out_dir}/features")
    state.save(spark, f"{out_dir}/state")
    stored = spark.read.parquet(f"{out_dir}/features")
    sink_csv(stored, f"{out_dir}/features_csv")
    return stored, state


def prepare_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready table in long form: one row per applicant and feature."""
    stored, state = prepare_feature_table(spark, data_dir, new_work_dir(spark, "feature-table"))
    return to_long(stored, state)


def prepare_feature_table_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready table as training reads it: one row per applicant, one column per feature."""
    return prepare_feature_table(spark, data_dir, new_work_dir(spark, "feature-table"))[0]


def feature_table_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved preparation state: position, fill value and scaling per feature."""
    out = new_work_dir(spark, "feature-state")
    t = CreditTables(spark, data_dir)
    _, state = prepare_features(t.application, t.bureau, t.bureau_balance, t.previous)
    state.save(spark, f"{out}/state")
    return (spark.read.parquet(f"{out}/state").where(col("kind") == "feature")
            .select("position", "feature", "fill_value", "scaled", "mean", "std"))


# --- Approximate statistics for very large tables -------------------------------

def approx_median_fill_values_job(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median per numeric column from a bounded quantile sketch.

    The rank error is at most ``values / accuracy``; the value count is exact.
    """
    app = CreditTables(spark, data_dir).application
    long = PP.long_values(app, _model_columns(app))
    return (long.groupBy(PP.NAME)
            .agg(F.count(PP.VALUE).alias("values"),
                 F.percentile_approx(PP.VALUE, 0.5, accuracy).alias("median")))


def approx_continuous_columns_job(spark: SparkSession, data_dir: str, lg_k: int = 14, exact_upto: int = 110) -> DataFrame:
    """Distinct values after exact-median filling, estimated with an HLL sketch.

    The sketch counts small cardinalities exactly and larger ones within a few
    tenths of a percent (relative standard error about 1.04 / 2^(lg_k/2)). Filling adds
    one value at most, which matters only to columns with nulls and up to
    ``exact_upto`` values; only those are profiled exactly.
    """
    app = CreditTables(spark, data_dir).application
    cols = _model_columns(app)
    # the sketch takes integers: a 64-bit hash of each double stands for the value
    found = {r[PP.NAME]: r for r in PP.long_values(app, cols).groupBy(PP.NAME).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.when(col(PP.VALUE).isNotNull(), F.xxhash64(PP.VALUE)), lg_k)),
                   F.lit(0)).alias("distinct"),
        F.count_if(col(PP.VALUE).isNull()).alias("nulls")).collect()}
    counts = {c: found[c]["distinct"] if c in found else 0 for c in cols}
    small = [c for c in cols if c in found and found[c]["nulls"] and counts[c] <= exact_upto]
    if small:
        counts |= {r[PP.NAME]: r["filled_distinct"] for r in PP.numeric_profile(app, small, moments=False).collect()}
    return spark.createDataFrame([(c, n, n > credit.CONTINUOUS_ABOVE) for c, n in counts.items()],
                                 f"{PP.NAME} string, distinct_values long, scaled boolean")


# --- Reference SQL --------------------------------------------------------------

EMPLOYMENT_SENTINEL_CLEANING_SQL = """
SELECT SK_ID_CURR, nullif(DAYS_EMPLOYED, 365243) AS DAYS_EMPLOYED,
       CAST(coalesce(DAYS_EMPLOYED = 365243, false) AS INTEGER) AS DAYS_EMPLOYED_ANOM,
       nullif(DAYS_EMPLOYED, 365243) / -365.0 AS YEARS_EMPLOYED
FROM application
"""

RATIO_FEATURES_SQL = """
WITH a AS (
  SELECT SK_ID_CURR,
         CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS credit,
         CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS annuity,
         CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS income,
         CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS fam
  FROM application
)
SELECT SK_ID_CURR, credit / nullif(income, 0) AS CREDIT_INCOME_RATIO,
       annuity / nullif(income, 0) AS ANNUITY_INCOME_RATIO, credit / nullif(fam, 0) AS CREDIT_PER_PERSON
FROM a
"""

MISSING_INDICATORS_SQL = """
SELECT SK_ID_CURR,
       CAST(EXT_SOURCE_1 IS NULL OR isnan(EXT_SOURCE_1) AS INTEGER) AS EXT_SOURCE_1_IS_NULL,
       CAST(EXT_SOURCE_2 IS NULL OR isnan(EXT_SOURCE_2) AS INTEGER) AS EXT_SOURCE_2_IS_NULL,
       CAST(EXT_SOURCE_3 IS NULL OR isnan(EXT_SOURCE_3) AS INTEGER) AS EXT_SOURCE_3_IS_NULL
FROM application
"""

CLEAN_APPLICATION_SQL = f"""
WITH e AS (
  SELECT SK_ID_CURR,
         CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS e1,
         CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS e2,
         CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS e3
  FROM application
), m AS (SELECT median(e1) AS m1, median(e2) AS m2, median(e3) AS m3 FROM e)
SELECT s.SK_ID_CURR, s.DAYS_EMPLOYED, s.DAYS_EMPLOYED_ANOM, s.YEARS_EMPLOYED,
       r.CREDIT_INCOME_RATIO, r.ANNUITY_INCOME_RATIO, r.CREDIT_PER_PERSON,
       coalesce(e.e1, m.m1) AS EXT_SOURCE_1, coalesce(e.e2, m.m2) AS EXT_SOURCE_2,
       coalesce(e.e3, m.m3) AS EXT_SOURCE_3,
       CAST(e.e1 IS NULL AS INTEGER) AS EXT_SOURCE_1_IS_NULL,
       CAST(e.e2 IS NULL AS INTEGER) AS EXT_SOURCE_2_IS_NULL,
       CAST(e.e3 IS NULL AS INTEGER) AS EXT_SOURCE_3_IS_NULL
FROM ({EMPLOYMENT_SENTINEL_CLEANING_SQL}) s
JOIN ({RATIO_FEATURES_SQL}) r ON s.SK_ID_CURR = r.SK_ID_CURR
JOIN e ON s.SK_ID_CURR = e.SK_ID_CURR, m
"""
