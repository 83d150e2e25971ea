"""Credit-history features that are kept up to date as new rows are delivered.

Each delivery gets a folder of its own, which is never changed afterwards:

* ``credits``: the delivered credits, with the columns that the features need;
* ``balance_sizes``: the delivered monthly rows, counted per credit. Counts add up over
  deliveries, so monthly rows are read once, and those that come before their credit wait here;
* ``changed``: the applicants whom the delivery concerns;
* ``features``: the features of all applicants so far.

Only the applicants in ``changed`` are rolled up again, from their credits in all
deliveries. The others keep the row of the delivery before. A delivery that failed
halfway is repeated into a new folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens import credit
from loanlens.operators import rollup as R

CREDIT_COLUMNS = [credit.BUREAU_KEY, credit.APP_KEY,
                  *[column for column, _ in credit.BUREAU_SPEC if not column.startswith("BB_")]]


def deliver_credits(bureau: DataFrame, balance: DataFrame, out_dir: str, earlier: Sequence[str] = ()) -> DataFrame:
    """Store a delivery of credits and monthly balances in ``out_dir`` and return the features after it.

    ``earlier`` lists the folders of all earlier deliveries, oldest first. The result has the
    columns of the credit-history features, and ``refreshed``: whether this delivery had
    a credit of the applicant, or a monthly row of one of their credits.
    """
    spark = bureau.sparkSession
    bureau.select(*CREDIT_COLUMNS).write.parquet(f"{out_dir}/credits")
    R.balance_rollup(balance).select(credit.BUREAU_KEY, "BB_SIZE").write.parquet(f"{out_dir}/balance_sizes")
    folders = [*earlier, out_dir]
    credits = spark.read.parquet(*[f"{f}/credits" for f in folders])
    new_credits, new_sizes = spark.read.parquet(f"{out_dir}/credits"), spark.read.parquet(f"{out_dir}/balance_sizes")

    (new_credits.select(credit.APP_KEY)
     .union(credits.join(new_sizes, credit.BUREAU_KEY, "left_semi").select(credit.APP_KEY))
     .distinct().write.parquet(f"{out_dir}/changed"))
    changed = spark.read.parquet(f"{out_dir}/changed")

    sizes = (spark.read.parquet(*[f"{f}/balance_sizes" for f in folders])
             .groupBy(credit.BUREAU_KEY).agg(F.sum("BB_SIZE").alias("BB_SIZE")))
    concerned = credits.join(changed, credit.APP_KEY, "left_semi") if earlier else credits
    features = R.rollup(R.join_balance(concerned, sizes), credit.APP_KEY, credit.BUREAU_SPEC, credit.BUREAU_PREFIX,
                        credit.BUREAU_COUNT).withColumn("refreshed", F.lit(True))
    if earlier:
        stored = spark.read.parquet(f"{earlier[-1]}/features")
        features = features.unionByName(stored.join(changed, credit.APP_KEY, "left_anti").withColumn("refreshed", F.lit(False)))
    features.write.parquet(f"{out_dir}/features")
    return spark.read.parquet(f"{out_dir}/features")
