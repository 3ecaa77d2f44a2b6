"""How a replica follows the journal."""

from __future__ import annotations

import re

from tests.conftest import folder
from tillsync.operators import replica
from tillsync.schemas import POS_STORE_TABLES
from tillsync.sources import read_table


def test_the_journal_is_not_shuffled_by_entry(spark, capsys):
    f, spec = folder("sf0.001"), next(s for s in POS_STORE_TABLES if s.table == "payments")
    rows, _ = replica.apply_staged(read_table(spark, f, "payments_prev"), read_table(spark, f, "payments"), read_table(spark, f, "outbox"), spec)
    rows.explain()
    plan = capsys.readouterr().out
    assert "outbox" in plan
    assert not re.search(r"hashpartitioning\(source_id#\d+, id#\d+L", plan)
