"""Value-priority, all-or-nothing stock allocation, exact and distributed.

New orders are decided one at a time by descending value: an order ships
only if every line fits the stock left by the earlier *accepted* orders, and
a rejected order takes nothing.  Because each verdict depends on earlier
verdicts, a single running sum per sku is wrong (it charges stock to orders
that end up rejected).

The plan here walks every sku by itself, in priority order and in parallel, and
repeats the walk until all skus agree.  A walk takes an order's lines on other
skus to fit or not as they did in the walk before, and keeps three counts of the
stock left for each (order, sku) row:

* ``best`` - no earlier undecided order takes anything: a row short even then
  rejects its order for good
* ``worst`` - all earlier undecided orders take theirs: an order whose rows all
  fit even then is accepted for good
* ``guess`` - the earlier orders that fit, as far as known, take theirs

Orders decided for good leave the walk.  If no row's guess differs from the walk
before, every row has seen exactly the stock that the accepted orders leave, so
the guesses are the one-at-a-time verdicts.  The highest undecided order is
always decided, so the walks end.

The first walk decides most orders that can be judged by themselves.  What hangs
on earlier verdicts settles slowly, as each walk carries a changed verdict only one
order further.  So once a walk decides less than half of its rows, the rest is
split by priority into ranges of bounded size.  One task decides a range order by
order, and the stock that its orders take is debited before the next range.

A walk reads its rows as a sorted stream and keeps a few numbers, so a sku in
very many orders needs no more memory than a rare one.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass
from functools import reduce

from pyspark import cloudpickle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.ordering import priority_keys
from stockflow.operators.lineage import cut_lineage
from stockflow.operators.numbering import number_rows
from stockflow.sources import schemas as S

# Orders per priority bucket.  Buckets split a hot sku's running sums over many
# tasks; their number per sku stays bounded by MAX_BUCKETS.  Below a million
# new orders even the hottest sku fits one task, and one bucket is used.
MIN_BUCKET_ORDERS = 1_000_000
MAX_BUCKETS = 4_096

# Rows of one priority range, which one task decides order by order.  Its size is
# fixed, whatever the input.  An input of at most SMALL_INPUT_ROWS rows is one range
# from the start; a larger one is walked at least once.
RANGE_ROWS = 1_000_000
SMALL_INPUT_ROWS = 1_000
# Ranges whose debits are kept apart before they are summed up in one table.
MOST_DEBIT_TABLES = 8

# What a walk knows of a row, and then of its order; an order is as good as its worst row.
REJECTED, UNDECIDED, ACCEPTED = -1, 0, 1

ROW_COLUMNS = "priority long, item long, need long, debit long, base long"

# Task functions defined here travel to executors by value, so workers need
# no copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def new_orders(orders: DataFrame) -> DataFrame:
    """Orders waiting for allocation: status exactly 'NOVO' (case and spaces count)."""
    return orders.filter(F.col("status") == F.lit(S.STATUS_NEW))


def opening_stock(products: DataFrame) -> DataFrame:
    """(sku, opening, known): stored stock per sku; ``known`` tells a stored null from an absent sku."""
    return products.select("sku", F.col("stock").alias("opening"), F.lit(True).alias("known"))


def with_opening(df: DataFrame, products: DataFrame) -> DataFrame:
    """Attach the opening stock of each row's sku; an absent sku has 0, a stored null stays null."""
    return (
        df.join(opening_stock(products), "sku", "left")
        .withColumn("opening", F.when(F.col("known"), F.col("opening")).otherwise(F.lit(0).cast(S.QUANTITY)))
        .drop("known")
    )


def work_queue(orders: DataFrame, batch_column: str | None = None) -> DataFrame:
    """New orders with their 1-based ``priority``: value descending, nulls first, then order id.

    With ``batch_column``, orders are first taken batch by batch (ascending),
    which is how a sequence of batches allocates: each against the stock left
    by the earlier ones.
    """
    keys = priority_keys()
    cols = ["order_id", "total_value"]
    if batch_column:
        keys = [F.col(batch_column).asc(), *keys]
        cols.append(batch_column)
    queue = new_orders(orders).select(*cols)
    return number_rows(queue, keys, "priority").select("order_id", "total_value", "priority")


def bucket_size(n_orders: int, min_orders: int = MIN_BUCKET_ORDERS) -> int:
    return max(min_orders, math.ceil(n_orders / MAX_BUCKETS))


@dataclass(frozen=True)
class Allocation:
    """Result of one allocation run.

    * ``queue``: new orders (order_id, total_value, priority, bucket)
    * ``demand``: one row per (order, sku) of new orders: need = largest line,
      debit = sum of lines, opening stock
    * ``verdicts``: (order_id, total_value, priority, bucket, accepted, status)
    * ``rounds``: number of walks over the skus
    * ``bucket``: the bucket column for running sums, None when one bucket holds all orders
    """

    queue: DataFrame
    demand: DataFrame
    verdicts: DataFrame
    rounds: int
    bucket: str | None = "bucket"


def order_demand(queue: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (new order, sku): the largest line (each line is checked alone)
    and the summed debit; lines of one order on one sku see the same stock."""
    lines = items.select("order_id", "sku", "quantity").join(queue.select("order_id", "priority", "bucket"), "order_id")
    grouped = lines.groupBy("order_id", "priority", "bucket", "sku").agg(
        F.max("quantity").alias("need"), F.sum("quantity").alias("debit"))
    return with_opening(grouped, products)


def _cents(col):
    return (col * 100).cast("long")


def _walk(batches):
    """Walk rows sorted by (item, priority); see the module text for ``best``, ``worst`` and ``guess``.

    Rows of orders accepted in the round before only debit the later rows of their item.
    """
    import pandas as pd

    here, sure, most, least, guessed = None, 0, 0, 0, 0
    for pdf in batches:
        bases, fit, known = [], [], []
        undecided = (pdf["verdict"] == UNDECIDED).tolist()
        for item, need, debit, base, is_open, blocked in zip(
                pdf["item"].tolist(), pdf["need"].tolist(), pdf["debit"].tolist(), pdf["base"].tolist(), undecided,
                pdf["blocked"].tolist(), strict=True):
            if item != here:
                here, sure, most, least, guessed = item, 0, 0, 0, 0
            if not is_open:
                sure += debit
                continue
            base -= sure
            fits = base - guessed >= need
            bases.append(base)
            fit.append(fits)
            if base - least < need:  # rejected for sure: its debit reaches no later row
                known.append(REJECTED)
                continue
            known.append(ACCEPTED if base - most >= need else UNDECIDED)
            if debit > 0:
                most += debit
            else:
                least += debit
            if fits and not blocked:
                guessed += debit
        rows = pdf.loc[undecided, ["priority", "item", "need", "debit"]]
        yield rows.assign(base=pd.Series(bases, rows.index, "int64"), fits=pd.Series(fit, rows.index, "bool"),
                          changed=pd.Series(fit, rows.index, "bool") != pdf.loc[undecided, "fits"],
                          known=pd.Series(known, rows.index, "int32"))


def _round(state: DataFrame) -> DataFrame:
    """One walk over all items, then the verdict of each order from all its rows.

    ``fits`` is the row's own guess, ``blocked`` tells that another row of the order does not fit.
    """
    walked = state.repartition("item").sortWithinPartitions("item", "priority").mapInPandas(
        _walk, f"{ROW_COLUMNS}, fits boolean, changed boolean, known int")
    per_order = Window.partitionBy("priority")
    misfits = F.count_if(~F.col("fits")).over(per_order)
    return (walked.withColumn("verdict", F.min("known").over(per_order)).withColumn("_misfits", misfits)
            .withColumn("blocked", F.col("_misfits") > F.when(F.col("fits"), 0).otherwise(1))
            .drop("known", "_misfits"))


def _decide_in_order(pdf):
    """The sequential rule over the rows of one priority range.

    Orders accepted in the last walk only debit later rows, undecided ones are judged
    against the stock left for them.  Returns a row for each order decided here, and one
    for each item with the quantity that the range takes of it.
    """
    import pandas as pd

    pdf = pdf.sort_values("priority", kind="stable")
    codes, items = pd.factorize(pdf["item"], use_na_sentinel=False)
    codes = codes.tolist()
    prios, needs, debits, bases, verdicts = (pdf[name].tolist() for name in ("priority", "need", "debit", "base", "verdict"))
    taken = [0] * len(items)
    out_prios, out_accepted = [], []
    i, n = 0, len(prios)
    while i < n:
        j, prio, fits = i, prios[i], True
        while j < n and prios[j] == prio:
            fits = fits and bases[j] - taken[codes[j]] >= needs[j]
            j += 1
        if verdicts[i] == ACCEPTED:
            fits = True
        else:
            out_prios.append(prio)
            out_accepted.append(fits)
        if fits:
            for k in range(i, j):
                taken[codes[k]] += debits[k]
        i = j
    orders = pd.DataFrame({"priority": pd.Series(out_prios, dtype="Int64"), "accepted": pd.Series(out_accepted, dtype="boolean")})
    return pd.concat([orders, pd.DataFrame({"item": items, "taken": pd.Series(taken, dtype="Int64")})])


def _priority_ranges(state: DataFrame, rows: int, range_rows: int) -> list[tuple[int, int]]:
    """(first, last) priority of consecutive ranges with about ``range_rows`` of the ``rows`` rows each."""
    n = math.ceil(rows / range_rows)
    inner = state.approxQuantile("priority", [i / n for i in range(1, n)], 0.1 / n) if n > 1 else []
    ends = [*sorted({int(p) for p in inner}), sys.maxsize]
    return list(zip([0, *[end + 1 for end in ends[:-1]]], ends, strict=True))


def _decide_by_ranges(state: DataFrame, rows: int, range_rows: int) -> list[DataFrame]:
    """(priority, accepted) of the undecided orders of ``state``, decided range after range."""
    ranges = _priority_ranges(state, rows, range_rows)
    state = state.select("priority", "item", "need", "debit", "base", "verdict")
    if len(ranges) > 1:  # in priority order, a range is read without the others
        state = cut_lineage(state.repartitionByRange("priority").sortWithinPartitions("priority"), "allocation-ranges")
    fields = f"priority long, accepted boolean, item {state.schema['item'].dataType.simpleString()}, taken long"
    decided, debits = [], []
    for first, last in ranges:
        here = state.filter(F.col("priority").between(first, last))
        if debits:
            if len(debits) > MOST_DEBIT_TABLES:
                debits = [cut_lineage(_total_debits(debits), "allocation-debits")]
            here = (here.join(_total_debits(debits), "item", "left")
                    .withColumn("base", F.col("base") - F.coalesce("taken", F.lit(0))).drop("taken"))
        done = cut_lineage(here.groupBy(F.lit(0).alias("_one")).applyInPandas(_decide_in_order, fields), "allocation-range")
        decided.append(done.filter(F.col("priority").isNotNull()).select("priority", "accepted"))
        debits.append(done.filter(F.col("taken") != 0).select("item", "taken"))
    return decided


def _total_debits(debits: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, debits).groupBy("item").agg(F.sum("taken").alias("taken"))


def _number_items(state: DataFrame) -> DataFrame:
    """``item`` as a number instead of the sku's text, which sorts and travels faster."""
    numbers = cut_lineage(state.select(F.col("item").alias("_sku")).distinct()
                          .withColumn("_number", F.monotonically_increasing_id()), "item-numbers")
    return (state.join(numbers, F.col("item").eqNullSafe(F.col("_sku")))
            .withColumn("item", F.col("_number")).drop("_sku", "_number"))


def allocate(orders: DataFrame, items: DataFrame, products: DataFrame, tail_rows: int | None = None,
             batch_column: str | None = None, bucket_orders: int = MIN_BUCKET_ORDERS) -> Allocation:
    """Decide every new order exactly as the one-at-a-time greedy would.

    ``tail_rows`` overrides RANGE_ROWS; 0 runs every order through the walks.
    ``batch_column`` (on ``orders``) allocates batch after batch, see ``work_queue``.
    ``bucket_orders`` is the smallest priority bucket (orders).
    """
    range_rows = RANGE_ROWS if tail_rows is None else tail_rows
    queue = work_queue(orders, batch_column)
    n_orders = queue.count()
    size = bucket_size(n_orders, bucket_orders)
    bucket = "bucket" if n_orders > size else None
    queue = queue.withColumn("bucket", F.floor((F.col("priority") - 1) / F.lit(size)).cast("long"))
    demand = cut_lineage(order_demand(queue, items, products), "demand")
    # The rounds work in whole cents as longs: exact for two-decimal stock, and
    # much cheaper than wide decimals.  An overflow raises (ANSI mode).
    # An unknown stock or quantity is never short, so those rows decide nothing.
    state = (demand.filter(F.col("opening").isNotNull() & F.col("need").isNotNull())
             .select("priority", F.col("sku").alias("item"), _cents(F.col("need")).alias("need"),
                     _cents(F.col("debit")).alias("debit"), _cents(F.col("opening")).alias("base"),
                     F.lit(UNDECIDED).alias("verdict"), F.lit(True).alias("fits"), F.lit(False).alias("blocked")))
    decided: list[DataFrame] = []
    remaining = state.count()
    in_order = 0 < remaining <= SMALL_INPUT_ROWS and range_rows > 0
    if not in_order or remaining > range_rows:
        state = _number_items(state)
    rounds = 0
    while remaining > 0 and not in_order:
        rounds += 1
        walked = cut_lineage(_round(state), "allocation-round")
        undecided = F.col("verdict") == F.lit(UNDECIDED)
        before = remaining
        remaining, changed = walked.agg(F.count_if(undecided), F.count_if("changed")).first()
        if not changed:  # all skus agree
            decided.append(walked.select("priority", F.when(undecided, F.col("fits") & ~F.col("blocked"))
                                         .otherwise(F.col("verdict") == F.lit(ACCEPTED)).alias("accepted")))
            break
        decided.append(walked.filter(~undecided).select("priority", (F.col("verdict") == F.lit(ACCEPTED)).alias("accepted")))
        state = walked.filter(F.col("verdict") != F.lit(REJECTED))
        in_order = range_rows > 0 and 0 < remaining and 2 * remaining > before
    if in_order:
        decided += _decide_by_ranges(state, state.count(), range_rows)
    if decided:
        per_order = reduce(DataFrame.unionByName, decided).distinct()
    else:
        per_order = queue.sparkSession.createDataFrame([], "priority long, accepted boolean")
    # An order without deciding rows is accepted; rows that share an order id share the better verdict.
    same_order = Window.partitionBy("order_id")
    verdicts = (
        queue.join(per_order, "priority", "left")
        .withColumn("accepted", F.bool_or(F.coalesce("accepted", F.lit(True))).over(same_order))
        .withColumn("status", F.when(F.col("accepted"), F.lit(S.STATUS_FULFILLED)).otherwise(F.lit(S.STATUS_AWAITING_PURCHASE)))
        .select("order_id", "total_value", "priority", "bucket", "accepted", "status")
    )
    return Allocation(queue=queue, demand=demand, verdicts=cut_lineage(verdicts, "verdicts"), rounds=rounds,
                      bucket=bucket)
