"""Fill-in-the-middle texts against a plain restatement with regular expressions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from brewlake.llm.fill_middle import SkipList, restored, with_middle_last

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n long, form string"


def plainly(doc_id: int | None, text: str) -> tuple:
    h = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in range(0, 32, 8))
    units = UNIT.findall(text)
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return text, len(units), "plain", None, None
    out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h4 % 100 < 80 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return out[1], len(units), out[0], len(p), len(m)


def test_places_of_all_ranks():
    draw = random.Random(3)
    for size in (0, 1, 7, 8, 9, 64, 65, 900):
        text = "".join(draw.choices("ab é\n\t𝒳\x0b ", k=size))
        units, found = UNIT.findall(text), SkipList(np.frombuffer(text.encode(), np.uint8))
        before = ["".join(units[:rank]) for rank in range(len(units) + 1)]
        assert [found.place(rank) for rank in range(found.units + 1)] == [(len(t), len(t.encode())) for t in before]


def test_texts_and_round_trip(spark):
    draw = random.Random(4)
    # Made-up texts; the columns n and form clash with those of the result.
    texts = {i: "".join(draw.choices("abc é\n𝒳<>PS ", k=draw.choice([1, 5, 80, 700]))) for i in range(150)}
    texts |= {200: None, 201: "", 202: " \n\t", 203: "a <P> b", 204: "x" * 300_000, 205: " " * 100_000, 206: "<S", None: "no id"}
    rows = [(i, t, 1, "x") for i, t in texts.items()] + [(7, texts[7], 2, "y")]
    found = with_middle_last(spark.createDataFrame(rows, SCHEMA).repartition(3))
    back = found.select("*", restored(F.col("text"), F.col("form")).alias("back")).collect()
    assert len(back) == len(rows)
    forms = set()
    for r in back:
        text = texts[r.doc_id] or ""
        assert (r.text, r.n, r.form, r.prefix_chars, r.middle_chars) == plainly(r.doc_id, text)
        assert r.back == text
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}
    assert with_middle_last(spark.createDataFrame([], SCHEMA)).count() == 0
