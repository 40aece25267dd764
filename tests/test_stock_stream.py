"""The streamed stock ledger over several micro-batches, late commands and restarts."""

import glob
import random
import shutil
from decimal import Decimal

import pytest
from steelyard.plans import batch
from steelyard.streaming import stock_ledger
from tests.helpers import commands, table

COLUMNS = ("cmd_id", "item_id", "accepted", "balance_after")


def verdicts(df):
    return sorted(tuple(map(str, (r[c] for c in COLUMNS))) for r in df.select(*COLUMNS).collect())


def test_whole_log_equals_the_batch_job(spark, small_dir, scratch):
    want = verdicts(batch.apply_stock_moves(spark, small_dir))
    assert verdicts(stock_ledger.stream_stock_ledger(spark, small_dir, scratch)) == want
    assert verdicts(stock_ledger.stream_stock_ledger(spark, small_dir, scratch)) == want


def test_a_late_move_changes_only_what_it_reaches():
    move = lambda seq, direction, qty: (seq, f"c{seq}", None, direction, Decimal(qty), True)
    moves, changed = stock_ledger.place_moves(Decimal(5), [], [move(10, "out", 4), move(20, "out", 3), move(30, "in", 9)], 0)
    assert [m[6] for m in moves] == [None, "insufficient_stock", None] and changed == [0, 1, 2]
    moves, changed = stock_ledger.place_moves(Decimal(5), moves, [move(15, "in", 2), move(10, "out", 4)], 1)
    assert [m[7] for m in moves] == [1, 3, 0, 9] and changed == [1, 2, 3]
    moves, changed = stock_ledger.place_moves(Decimal(5), moves, [move(16, "out", 99)], 2)
    assert changed == [2] and len(moves) == 5
