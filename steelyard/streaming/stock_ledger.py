"""The stock ledger as a stream with keyed state.

Every item's state holds its balance and the moves read lately, so a
micro-batch reads only its new commands and the state. A command that arrives
after later ones of its item goes to its place in seq order, and the verdicts
behind it are made again where its effect reaches them. Moves that have been in
the state for the retention time are closed: only the balance after them stays,
so the state does not grow with the log. A command that belongs before closed
moves cannot be placed there any more; its item is then judged anew, as a whole,
from the moves that the stream has written.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from steelyard.operators import stock
from steelyard.operators.fold import ship_code
from steelyard.sources.schemas import NUM
from steelyard.sources.tables import Tables
from steelyard.streaming.jobs import command_stream, run_to_end

#: How long, after it was read, a move can still be preceded by a late one without judging the whole item anew.
RETENTION_DAYS = 14

MOVE = [("seq", T.LongType()), ("cmd_id", T.StringType()), ("static_reason", T.StringType()), ("direction", T.StringType()),
        ("qty", NUM), ("job_ok", T.BooleanType())]
NAMES = [n for n, _ in MOVE]
#: Written per judged move; ``revision`` counts the item's micro-batches, and the highest is the valid one.
LEDGER = T.StructType([T.StructField(n, t) for n, t in [
    ("item_id", T.StringType()), *MOVE, ("reason", T.StringType()), ("balance_after", NUM), ("revision", T.LongType()),
    ("late", T.BooleanType()), ("closed", T.BooleanType())]])
#: The balance before the open moves, the highest closed seq, and the open moves with their verdicts and reading times.
STATE = T.StructType([T.StructField("revision", T.LongType()), T.StructField("balance", NUM), T.StructField("closed_seq", T.LongType())] + [
    T.StructField(n, T.ArrayType(t)) for n, t in [*MOVE, ("reason", T.StringType()), ("balance_after", NUM), ("read_at", T.LongType())]])


def place_moves(balance: Decimal | None, moves: list[tuple], new: list[tuple], read_at: int) -> tuple[list[tuple], list[int]]:
    """Put new moves among the open ones in seq order and judge what they may change.

    An open move is (*move, reason, balance_after, read_at). Returns all of
    them, and the positions of those that are new or judged otherwise.
    """
    known = {m[1] for m in moves}
    added = {m[1]: (*m, None, None, read_at) for m in new if m[1] not in known}
    merged = sorted([*moves, *added.values()], key=lambda m: m[:2])
    changed, left = [], len(added)
    for i, m in enumerate(merged):
        fresh = m[1] in added
        if left == len(added) and not fresh:
            balance = m[7]
            continue
        left -= fresh
        reason, after, _, _ = stock.decide_move(balance, *m[2:6])
        if fresh or (reason, after) != m[6:8]:
            merged[i] = (*m[:6], reason, after, m[8])
            changed.append(i)
        elif not left:
            break
        balance = after
    return merged, changed


def _keeper(retention_ms: int):
    """The function that Spark calls per item and micro-batch, or when an item's timer runs out."""
    def keep(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        revision, balance, closed_seq, moves, item_id = 0, None, -1, [], None
        if state.exists:
            revision, balance, closed_seq, *columns = state.get
            moves = list(zip(*columns))
        new = []
        if not state.hasTimedOut:
            for rows in frames:
                rows = rows.astype(object).where(rows.notna(), None)
                if not state.exists and not new and len(rows):
                    balance = rows["i_balance"].iloc[0]
                item_id = rows["item_id"].iloc[0] if len(rows) else item_id
                new += rows[NAMES].itertuples(index=False, name=None)
        seen = max([closed_seq, *(m[0] for m in moves)])
        behind = [m for m in new if m[0] <= closed_seq]
        moves, changed = place_moves(balance, moves, [m for m in new if m[0] > closed_seq], now)
        fresh = {m[1] for m in new}
        out = [(item_id, *moves[i][:8], revision + 1, moves[i][1] in fresh and moves[i][0] < seen, False) for i in changed]
        out += [(item_id, *m, None, None, revision + 1, True, True) for m in behind]
        done = 0
        while done < len(moves) and moves[done][8] + retention_ms <= now:
            closed_seq, balance = moves[done][0], moves[done][7]
            done += 1
        moves = moves[done:]
        if moves or balance is not None:
            state.update((revision + 1, balance, closed_seq, *([m[i] for m in moves] for i in range(9))))
            if moves:
                state.setTimeoutDuration(max(1, moves[0][8] + retention_ms - now))
        else:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=LEDGER.fieldNames(), dtype=object)
    return keep


def current_ledger(written: DataFrame, items: DataFrame) -> DataFrame:
    """The valid verdict of every move that the stream has written.

    Items with a command that came too late for their state are judged anew.
    """
    verdicts = written.filter("NOT closed").groupBy("cmd_id").agg(F.max_by(F.struct(*[c for c in written.columns if c != "cmd_id"]), "revision").alias("v")).select("cmd_id", "v.*")
    missed = written.filter("closed").join(verdicts, "cmd_id", "left_anti")
    again = missed.select("item_id").distinct()
    moves = verdicts.unionByName(missed.dropDuplicates(["cmd_id"])).join(again, "item_id", "left_semi")
    opening = items.select(F.col("id").alias("item_id"), F.lit(True).alias("i_exists"), F.col("qty_on_hand").alias("i_balance"))
    columns = ["cmd_id", "seq", "item_id", F.col("reason").isNull().alias("accepted"), "balance_after"]
    kept = verdicts.join(again, "item_id", "left_anti").select(*columns)
    if missed.isEmpty():
        return kept
    return kept.unionByName(stock.fold_moves(moves.join(opening, "item_id", "left")).select(*columns))


def stream_stock_ledger(spark: SparkSession, root: str, out: str, max_files: int | None = None,
                        retention_days: float = RETENTION_DAYS) -> DataFrame:
    """Judge the stock moves that arrived since the last call with the same ``out``; return all verdicts.

    Writes the judged moves to ``ledger`` and, per call, closing balances and
    the number of late commands per item to new folders in ``balances``. A
    micro-batch holds one item's new moves in one task; ``max_files`` bounds it.
    """
    t = Tables(spark, root)
    cmds = command_stream(spark, root, max_files).filter("command = 'move_inventory'")
    moves = stock.move_events(cmds, t.users, t.inventory_items, t.jobs).select(
        "item_id", *[F.col(n).cast(dtype) for n, dtype in MOVE],
        F.when(F.col("i_exists"), F.coalesce("i_balance", F.lit(0))).cast(NUM).alias("i_balance"),
        F.coalesce("item_id", "cmd_id").alias("ledger"))
    ship_code()
    judged = moves.groupBy("ledger").applyInPandasWithState(
        _keeper(int(retention_days * 86_400_000)), LEDGER, STATE, "append", GroupStateTimeout.ProcessingTimeTimeout)
    writer = (judged.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{out}/_checkpoint")
              .option("path", f"{out}/ledger").trigger(availableNow=True))
    # With empty micro-batches a stream that has timers would never end; they run out in the next one with data.
    empty_batches = spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled")
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", empty_batches)
    run_to_end(query)
    written = spark.read.schema(LEDGER).parquet(f"{out}/ledger")
    verdicts = current_ledger(written, t.inventory_items)
    late = written.filter("late").groupBy("item_id").agg(F.count_distinct("cmd_id").alias("n_late"))
    (verdicts.filter("balance_after IS NOT NULL").groupBy("item_id").agg(F.max_by("balance_after", F.struct("seq", "cmd_id")).alias("qty_on_hand"))
     .join(late, "item_id", "left").withColumn("n_late", F.coalesce("n_late", F.lit(0))).write.parquet(f"{out}/balances/{uuid.uuid4().hex}"))
    return verdicts.select("cmd_id", "item_id", "accepted", "balance_after")
