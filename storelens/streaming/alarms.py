"""Alarms for products whose claims outrun their recent sales, while both tables stream in.

Each product has a running score: claims raise it, watched sales lower it, and
it never falls below zero, so it climbs only while claims come faster than
sales justify.  A day is settled once both streams have reached a later one.  Its alarms are
then final and written, and the scores are kept, so the next run reads only
recent sales and starts from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.merge import BATCH, append_log, read_log
from storelens.sources import RetailTables
from storelens.sources.storage import ensure_checkpoint_dir, output_path

from .jobs import _claims, _follow, _root, _sales

ALARM = "struct<alarm_date: date, score: bigint, watched_sales: bigint>"
_SCORES = "product_id long, score long"
_ALARMS = "product_id long, alarm_date date, score long, watched_sales long"


def _schema(ddl: str):
    from pyspark.sql.types import StructType
    return StructType.fromDDL(ddl)


def advance_scores(scores: DataFrame, sales: DataFrame, claims: DataFrame, since: int, until: int,
                   watched_days: int = 180, per_claim: int = 1000, limit: int = 3000) -> DataFrame:
    """``product_id``, its ``score`` after day ``until`` and its ``alarms`` since the day after ``since``.

    ``scores`` are those of day ``since``.  ``sales`` has ``sale_id``,
    ``product_id`` and the day it ``arrived``, ``claims`` ``sale_id`` and ``claim_arrived``, once
    per id.  Days are numbers.  A claim counts on the first day by which it
    and its sale are there, if the sale is still watched.
    """
    recent = sales.where(F.col("product_id").isNotNull() & F.col("arrived").between(since - watched_days + 1, until))
    watch = recent.select("product_id", F.explode(F.array(
        F.struct(F.greatest("arrived", F.lit(since + 1)).alias("day"), F.lit(1).alias("sales"), F.lit(0).alias("claims")),
        F.struct((F.col("arrived") + watched_days + 1).alias("day"), F.lit(-1).alias("sales"), F.lit(0).alias("claims")))).alias("e")).select("product_id", "e.*")
    day = F.greatest("arrived", "claim_arrived")
    counted = (claims.join(recent, "sale_id").where(day.between(since + 1, until) & (day <= F.col("arrived") + watched_days))
               .select("product_id", day.alias("day"), F.lit(0).alias("sales"), F.lit(1).alias("claims")))
    # At most two rows per product and calendar day are left after this.
    daily = watch.where(F.col("day") <= until).unionByName(counted).groupBy("product_id", "day").agg(F.sum("sales").alias("sales"), F.sum("claims").alias("claims"))
    events = daily.groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct("day", "sales", "claims"))).alias("events"))

    def step(state, event):
        quiet = F.greatest(state["score"] - state["watched"] * (event["day"] - state["day"] - 1), F.lit(0))
        watched = state["watched"] + event["sales"]
        score = F.greatest(quiet + per_claim * event["claims"] - watched, F.lit(0))
        alarm = F.array(F.struct(F.date_from_unix_date(event["day"]).alias("alarm_date"), score.alias("score"), watched.alias("watched_sales")))
        return F.struct(event["day"].alias("day"), watched.alias("watched"), F.when(score >= limit, 0).otherwise(score).cast("long").alias("score"),
                        F.when(score >= limit, F.concat(state["alarms"], alarm)).otherwise(state["alarms"]).alias("alarms"))

    start = F.struct(F.lit(since).alias("day"), F.lit(0).cast("long").alias("watched"), F.coalesce("score", F.lit(0)).cast("long").alias("score"),
                     F.array().cast(f"array<{ALARM}>").alias("alarms"))
    end = F.greatest(F.col("s.score") - F.col("s.watched") * (until - F.col("s.day")), F.lit(0))
    return (events.join(scores, "product_id", "full")
            .select("product_id", F.aggregate(F.coalesce("events", F.array().cast(events.schema["events"].dataType)), start, step).alias("s"))
            .select("product_id", end.alias("score"), "s.alarms"))


def stream_claim_rate_alarms(spark: SparkSession, source: "str | RetailTables", output: str | None = None, sales_input: str | None = None,
                             claims_input: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """One row per alarm: ``product_id``, ``alarm_date``, ``score`` and ``watched_sales`` that day.

    The first arrival of every sale and claim counts, on the day it was
    loaded.  Sales are watched for 180 days.  A score gains 1000 per claim and
    loses 1 per watched sale and day; at 3000 it raises an alarm and
    starts again at 0.  Alarms of settled days are stored in ``output`` and never change; the result
    also has those of the days since, as they stand.
    """
    root, out = _root(source), output_path(spark, "stream_claim_rate_alarms", output)
    ensure_checkpoint_dir(spark)
    arrived = F.unix_date(F.to_date("loaded_at"))
    sales = _follow(spark, root, "sale_records", _sales(f"{out}/sales"), f"{out}/_checkpoints/sales", sales_input, files_per_batch)
    claims = _follow(spark, root, "warranty_claims", _claims(f"{out}/claims", keep="first"), f"{out}/_checkpoints/claims", claims_input, files_per_batch)
    sales, claims = sales.select("sale_id", "product_id", arrived.alias("arrived")), claims.select("sale_id", arrived.alias("claim_arrived"))
    ends = [df.agg(F.min(c), F.max(c)).first() for df, c in ((sales, "arrived"), (claims, "claim_arrived"))]
    alarms = lambda found: found.select("product_id", F.inline("alarms"))
    stored = lambda: read_log(spark, f"{out}/alarms", _schema(_ALARMS)).drop(BATCH).distinct()
    if not any(last for _, last in ends):
        return stored()
    first, last = min(f for f, _ in ends if f is not None), max(e for _, e in ends if e is not None)
    over = min(first if e is None else e for _, e in ends) - 1  # both streams are past this day
    # Scores are stored under the number of the last settled day, with one row that is always there.
    log = read_log(spark, f"{out}/scores", _schema(_SCORES))
    settled = log.agg(F.max(BATCH)).first()[0]
    since = first - 1 if settled is None else settled
    scores = log.where((F.col(BATCH) == since) & F.col("product_id").isNotNull()).drop(BATCH).distinct()
    if since < over:
        found = advance_scores(scores, sales, claims, since, over).checkpoint()
        append_log(alarms(found), f"{out}/alarms", over)
        scores = found.where("score > 0").select("product_id", "score")
        append_log(scores.unionByName(spark.createDataFrame([(None, 0)], _SCORES)), f"{out}/scores", over)
        since = over
    return stored().unionByName(alarms(advance_scores(scores, sales, claims, since, last)))
