"""Fill-in-the-middle examples against a plain rebuild of their definition."""

import hashlib
import random
import re

import numpy as np

from darkstore.llm import fill_in_middle as fim
from tests.llm.texts import documents, odd_texts, prose


def expected(doc_id, text: str) -> tuple:
    """The example by regular expressions over code points."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_their_definition_and_restore_the_text(spark):
    rng = random.Random(8)
    alphabet = "abzAZ@[`{ \n<PSM>09éß日😀\u0000\u007f"
    texts = [t for t in odd_texts() if not isinstance(t, tuple)]
    texts += ["has a <S> mark", "<P>", "<", "ab<", "P>ab", "a" * 64, "é" * 33, *map(chr, (0x7F, 0x80, 0x7FF, 0x800, 0x10FFFF))]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(1, 60))) for _ in range(400)]
    rows = [(i, t, "en") for i, t in enumerate(texts)] + [(None, "no id here", None), (3, "one", "en"), (3, "one", "en")]
    got = fim.fill_in_middle(documents(spark, rows).repartition(3)).withColumn("restored", fim.restored_text()).collect()
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in got), key=repr) == \
        sorted(((i, *expected(i, t or ""), t or "") for i, t, _ in rows), key=repr)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_texts_larger_than_a_slice_and_empty_tables(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, 250_000, 5000) + " end" * i, "en") for i in range(3)]
    got = fim.fill_in_middle(documents(spark, rows).coalesce(1)).collect()
    assert [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got] == \
        [(i, *expected(i, t)) for i, t, _ in rows]
    assert fim.fill_in_middle(documents(spark, rows).limit(0)).count() == 0


def test_every_unit_can_be_looked_up():
    text = "The 2 cats, été\n日本 end".encode()
    data = np.frombuffer(text, np.uint8)
    ends = fim.unit_ends(data)
    so_far = np.cumsum(np.bitwise_count(ends), dtype=np.int64)
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text.decode())
    cuts = [fim.end_of_unit(ends, so_far, k) for k in range(len(units) + 1)]
    assert [text[a:b].decode() for a, b in zip(cuts, cuts[1:])] == units
