"""Questions about the stored flows: who keeps buying, and do institutions agree."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.functions import text as T
from flowlake.operators import institutional as I
from flowlake.operators import loading as L
from flowlake.operators.dims import bounded_broadcast
from flowlake.plans import loads
from flowlake.session import run_folder
from flowlake.sinks.files import write_and_read
from flowlake.sources.tables import read_table


def net_of_row() -> Column:
    """Net lots of a stored row: as stored, else bought minus sold with a missing side as 0."""
    zero = F.lit(0)
    return F.coalesce("net_lots", F.coalesce("buy_lots", zero) - F.coalesce("sell_lots", zero))


def market_days(flows: DataFrame) -> DataFrame:
    """The days on which anything is stored, numbered from 1: one row per calendar day at most."""
    return flows.select(F.to_date("da").alias("day")).distinct().withColumn("day_no", F.row_number().over(Window.orderBy("day")))


def buying_runs(flows: DataFrame) -> DataFrame:
    """Longest series of market days on which a branch net-bought the same stock each day.

    Market days are the days on which anything is stored, so weekends and holidays
    break no run. A run of one day counts.
    """
    key = ["broker_code", "branch_code", "code"]
    nets = flows.groupBy(F.to_date("da").alias("day"), *key).agg(F.sum(net_of_row()).alias("net"))
    bought = nets.where("net > 0").join(F.broadcast(market_days(flows)), "day")
    # Within a run, the day's number and the row's number grow together.
    run = F.col("day_no") - F.row_number().over(Window.partitionBy(*key).orderBy("day_no"))
    return bought.withColumn("run", run).groupBy(*key, "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days"), F.sum("net").alias("net_lots"),
    ).drop("run")


def accumulation_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of market days on which a branch kept net-buying the same stock."""
    return buying_runs(read_table(spark, folder, "stored_flows"))


def without_totals(flows: DataFrame) -> DataFrame:
    """Stored rows with their ``trade_date`` and ``net``, without brokers' totals.

    A broker's own total row would count its branches twice, so it is left out
    for brokers that have any branch rows.
    """
    total = F.coalesce(F.col("broker_code").isin(F.col("branch_code"), F.col("branch_code_raw")), F.lit(False))
    traded = F.coalesce("buy_lots", F.lit(0)) + F.coalesce("sell_lots", F.lit(0))
    rows = flows.select(F.to_date("da").alias("trade_date"), "code", "broker_code", "branch_code",
                        net_of_row().alias("net"), traded.alias("traded"), total.alias("total"))
    detailed = bounded_broadcast(rows.where("not total").select("broker_code", F.lit(True).alias("detailed")).distinct())
    return rows.join(detailed, "broker_code", "left").where("not total or detailed is null").drop("total", "detailed")


def branch_nets(flows: DataFrame) -> DataFrame:
    """Per day and stock the net of all branches, and how many rows bought and sold."""
    return without_totals(flows).groupBy("trade_date", "code").agg(
        F.sum("net").alias("branch_net_lots"),
        F.count_if(F.col("net") > 0).alias("buying_rows"), F.count_if(F.col("net") < 0).alias("selling_rows"),
    )


def institutional_nets(replies: DataFrame) -> DataFrame:
    """Per day and stock the institutions' net volume, from the earliest reply that has it."""
    rows = I.reply_rows(replies).where("not bad").withColumn("code", T.strip_ws("code")).where("code != ''")
    rows = rows.select(F.col("da").alias("trade_date"), F.concat("code", F.lit(T.TICKER_SUFFIX)).alias("code"),
                       F.col("net_buy_volume_by_three_legal_entities").alias("institutional_net"),
                       "requested_at", "reply_id", "row_idx")
    order = [F.col(c) for c in ("requested_at", "reply_id", "row_idx")]
    return L.earliest_per_key(rows, ["trade_date", "code"], order).select("trade_date", "code", "institutional_net")


def compare_institutional(spark: SparkSession, folder: str) -> DataFrame:
    """Each stock's daily net flow over all branches beside the institutions' net volume."""
    flows = branch_nets(read_table(spark, folder, "stored_flows"))
    return flows.join(institutional_nets(read_table(spark, folder, "institutional_replies")), ["trade_date", "code"], "full")


def concentration(flows: DataFrame, windows: tuple[int, ...] = (5, 20), leaders: int = 15) -> DataFrame:
    """Per stock, market day and window, how much of the trade the largest buyers and sellers account for.

    A window is that market day and those before it. Each branch-day is counted
    towards the windows that hold it, so one shuffle by branch and one by stock do all.
    """
    days = F.broadcast(market_days(flows))
    last = days.agg(F.max("day_no")).first()[0] or 0
    key = ["code", "broker_code", "branch_code"]
    daily = without_totals(flows).groupBy(*key, "trade_date").agg(F.sum("net").alias("net"), F.sum("traded").alias("traded"))
    daily = daily.join(days, F.col("trade_date") == F.col("day"))
    ahead = F.sequence(F.lit(0), F.least(F.lit(max(windows) - 1), F.lit(last) - F.col("day_no")))
    spread_out = daily.select(*key, "day_no", "net", "traded", F.explode(ahead).alias("age"))
    sums = [F.sum(F.when(F.col("age") < w, F.col(c)).otherwise(0)).alias(f"{c}_{w}") for w in windows for c in ("net", "traded")]
    branches = spread_out.groupBy(*key, (F.col("day_no") + F.col("age")).alias("day_no")).agg(F.min("age").alias("age"), *sums)
    # A list holds one number per branch of the directory at most.
    stocks = branches.groupBy("code", "day_no").agg(
        F.min("age").alias("age"), *[F.sum(f"traded_{w}").alias(f"traded_{w}") for w in windows],
        *[F.sort_array(F.collect_list(f"net_{w}")).alias(f"nets_{w}") for w in windows]).where("age = 0")

    def total(nets: Column) -> Column:
        return F.aggregate(F.slice(nets, 1, leaders), F.lit(0).cast("bigint"), lambda a, b: a + b)

    each = F.explode(F.array(*[F.struct(
        F.lit(w).alias("window_days"),
        total(F.reverse(F.filter(f"nets_{w}", lambda n: n > 0))).alias("top_buy_lots"),
        total(F.filter(f"nets_{w}", lambda n: n < 0)).alias("top_sell_lots"),
        F.col(f"traded_{w}").alias("traded_lots")) for w in windows]))
    rows = stocks.select("code", "day_no", each.alias("w")).join(days, "day_no").select(F.col("day").alias("trade_date"), "code", "w.*")
    return rows.withColumn("concentration", (F.col("top_buy_lots") + F.col("top_sell_lots")) / F.nullif("traded_lots", F.lit(0)))


def flow_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a few branches dominate each stock's net flow over the last 5 and 20 market days."""
    return concentration(read_table(spark, folder, "stored_flows"))


def reconcile_flows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Flows that only the fact table or only the processed CSVs have, or that differ between them.

    A missing quantity counts as 0 and a missing net as bought minus sold, on both sides.
    """
    key, lots = ["trade_date", "broker_code", "branch_code", "code"], ["buy_lots", "sell_lots", "net_lots"]
    rows = loads.typed_csv_rows(spark, folder, out or run_folder(spark, "reconcile_flows")).where("metric_type = 'lots'")
    files = rows.groupBy(*key).agg(F.min_by(F.struct(*lots), loads.latest_first()).alias("f")).select(*key, "f.*")

    def side(table: DataFrame, name: str) -> DataFrame:
        numbers = F.struct(F.coalesce("buy_lots", F.lit(0)).alias("buy"), F.coalesce("sell_lots", F.lit(0)).alias("sell"), net_of_row().alias("net"))
        return table.select(*key, numbers.alias(name))

    stored = read_table(spark, folder, "stored_flows").withColumn("trade_date", F.to_date("da"))
    both = side(files, "file").join(side(stored, "table"), key, "full").where(~F.col("file").eqNullSafe(F.col("table")))
    status = F.when(F.col("table").isNull(), "only_file").when(F.col("file").isNull(), "only_table").otherwise("different")
    return both.select(*key, status.alias("status"), *[F.col(f"{t}.{q}").alias(f"{t}_{q}_lots") for t in ("file", "table") for q in ("buy", "sell", "net")])


def branch_scores(flows: DataFrame) -> DataFrame:
    """How the prices of the stocks that each branch net-bought moved until the next day with a price.

    ``flows`` holds lots and amounts side by side. A stock's price on a day is its
    traded amount per traded lot; every purchase counts once, however large.
    """
    filled = flows.dropna(subset=["buy_lots", "sell_lots", "buy_amount", "sell_amount"])
    day = filled.groupBy("code", "trade_date").agg(F.sum(F.col("buy_amount") + F.col("sell_amount")).alias("amount"),
                                                   F.sum(F.col("buy_lots") + F.col("sell_lots")).alias("lots"))
    prices = day.where("amount > 0 and lots > 0").select("code", "trade_date", (F.col("amount") / F.col("lots")).alias("price"))
    # One row per market day of a stock.
    later = F.lead("price").over(Window.partitionBy("code").orderBy("trade_date"))
    prices = prices.withColumn("later", later)
    signals = flows.where("net_lots > 0").join(prices, ["code", "trade_date"], "left")
    return signals.groupBy("broker_code", "branch_code").agg(
        F.count(F.lit(1)).alias("signals"), F.count("later").alias("priced_signals"),
        F.count_if(F.col("later") > F.col("price")).alias("wins"), F.avg(F.col("later") / F.col("price") - 1).alias("mean_return"))


def score_branches(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Score each branch as one to follow, from the processed CSVs."""
    out = out or run_folder(spark, "score_branches")
    flows = loads.side_by_side(loads.typed_csv_rows(spark, folder, out))
    return branch_scores(write_and_read(spark, flows, f"{out}/flows"))


#: Branches whose purchases are compared in one task, and purchases a task holds, on average.
BRANCH_BLOCK = 1_000
PURCHASES = 4_000_000


def shared_purchases(block: pa.Table, size: int) -> pa.Table:
    """How many (day, stock) purchases each two branches of a block have in common.

    With branches of two blocks of ``size``, only pairs across them count.
    """
    branches, branch = np.unique(block["branch"].to_numpy(), return_inverse=True)
    items, item = np.unique(block["item"].to_numpy(), return_inverse=True)
    common = np.zeros((len(branches), len(branches)), np.int64)
    order = np.argsort(item)
    branch, item = branch[order], item[order]
    width = 4_096
    for first in range(0, len(items), width):
        some = slice(*np.searchsorted(item, [first, first + width]))
        bought = np.zeros((len(branches), width), np.float32)
        bought[branch[some], item[some] - first] = 1
        common += (bought @ bought.T).astype(np.int64)
    i, j = np.nonzero(np.triu(common, 1))
    a, b = block["a"][0].as_py(), block["b"][0].as_py()
    across = (branches[i] // size == a) & (branches[j] // size == b)
    i, j = i[across], j[across]
    return pa.table({"branch_1": branches[i], "branch_2": branches[j], "shared": common[i, j]})


def buying_partners(flows: DataFrame, min_shared: int = 5) -> DataFrame:
    """Pairs of branches that net-bought the same stock on the same day at least ``min_shared`` times.

    Much-traded stocks count like all others. Branches are compared in blocks by
    products of 0/1 matrices, so no task lists the pairs of a popular purchase.
    """
    who = ["broker_code", "branch_code"]
    bought = without_totals(flows).groupBy(*who, "trade_date", "code").agg(F.sum("net").alias("net")).where("net > 0")
    bought = write_and_read(flows.sparkSession, bought.select(*who, "trade_date", "code"), run_folder(flows.sparkSession, "purchases"))
    # One row per branch of the directory.
    branches = bought.groupBy(*who).agg(F.count(F.lit(1)).alias("purchases"))
    branches = branches.withColumn("branch", (F.row_number().over(Window.orderBy(*who)) - 1).cast("bigint"))
    branches = write_and_read(flows.sparkSession, branches, run_folder(flows.sparkSession, "branches"))
    size = BRANCH_BLOCK
    blocks, shards = -(-branches.count() // size), bought.count() // PURCHASES + 1
    block, other = F.floor(F.col("branch") / size), F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1))))
    # A checksum of 64 bits stands for a purchase.
    rows = bought.join(bounded_broadcast(branches), who).select("branch", F.xxhash64("trade_date", "code").alias("item"), block.alias("block"), other.alias("with"))
    rows = rows.select("branch", "item", F.least("block", "with").alias("a"), F.greatest("block", "with").alias("b"), F.pmod("item", F.lit(shards)).alias("shard"))
    pairs = rows.groupBy("a", "b", "shard").applyInArrow(lambda block: shared_purchases(block, size), "branch_1 long, branch_2 long, shared long")
    pairs = pairs.groupBy("branch_1", "branch_2").agg(F.sum("shared").alias("shared")).where(F.col("shared") >= min_shared)
    named = lambda n: bounded_broadcast(branches.select(*[F.col(c).alias(f"{c}_{n}") for c in (*who, "purchases", "branch")]))
    pairs = pairs.join(named(1), "branch_1").join(named(2), "branch_2")
    return pairs.select(*[f"{c}_{n}" for n in (1, 2) for c in who], "purchases_1", "purchases_2", "shared",
                        (F.col("shared") / (F.col("purchases_1") + F.col("purchases_2") - F.col("shared"))).alias("similarity"))


def linked_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of branches that keep buying the same stocks on the same days, a sign of one investor behind both."""
    return buying_partners(read_table(spark, folder, "stored_flows"))
