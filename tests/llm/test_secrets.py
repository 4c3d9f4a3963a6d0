"""Known secrets are found exactly, random strings by their letters, prose left alone."""

from __future__ import annotations

import hashlib
import random
import re
import string

from blotter.llm import secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def base(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


# All credentials here are made up for the test.
TEXTS = [None, "", "no secrets, a token of thanks", "Token: token: abcdefg", 'API_KEY = "a.b-c+d/e=f" é☃🙂 passwd=12345 password:\'hunter22\'',
         "AKIA" + "A1B2" * 4 + " AKIA123 xAKIA" + "Z" * 16, "🙂 0123456789abcdef0123456789abcdef", "secret=" * 300,
         "token = " + "0a" * 20 + "\ntoken=" + "0a" * 20]


def test_report_matches_patterns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    made = spark.createDataFrame([(-i - 1, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, secrets string")
    texts = {r.doc_id: r.text or "" for r in docs.collect()} | {-i - 1: t or "" for i, t in enumerate(TEXTS)}
    rows = secrets.secret_report(docs.unionByName(made, allowMissingColumns=True)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = base(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest(), (texts[r.doc_id][:80], want, r.spans)
        assert set(filter(None, want.split(","))) <= set(r.spans.split(","))
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(want.count(k + ":") for k in secrets.KINDS[:3])


def test_random_strings(spark):
    draw = random.Random(3)
    key = lambda n: "".join(draw.choices(string.ascii_letters + string.digits, k=n))
    words = "read_configuration getDocumentIdentifier maximumPartitionBytes normalized_text_column streaming_checkpoint".split()
    model = secrets.train(spark.createDataFrame(
        [(key(32), True) for _ in range(200)] + [(w, False) for w in words * 40] + [(None, True)], "value string, random boolean"))
    held = [key(24) for _ in range(50)]
    docs = spark.createDataFrame([(i, f"see {k} in getMaximumDocumentBytes or streaming_text_column") for i, k in enumerate(held)],
                                 "doc_id bigint, text string")
    masked = [r.text for r in secrets.mask_secrets(docs, model).collect()]
    assert sum(t == "see [SECRET] in getMaximumDocumentBytes or streaming_text_column" for t in masked) >= 45


def test_clean_runs_stay(spark, data_dir):
    """Rule lines, paths, identifiers and dated names are no secrets; keys with the same marks are."""
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    clean = ["-" * 20, "=" * 20, "_" * 30, "=-" * 12, "/en/articles/history/", "2023-06-18-weekly-report",
             "getMaximumDocumentBytes", "MAXIMUM_BUFFER_SIZE_BYTES", "ISBN9783161484100", "X" * 20, "AbstractSingletonProxyFactoryBean"]
    keys = ["q7Xk/29sLq0Zx+VbN3mTy8Rw", "Zk9vYmQ3YmF6cXV4MTIzNA=="]  # made up for the test
    rows = spark.createDataFrame(list(enumerate(clean + keys)), "doc_id bigint, text string")
    masked = secrets.mask_secrets(rows, secrets.train(secrets.labelled_strings(docs))).orderBy("doc_id").collect()
    assert [r.text for r in masked] == clean + ["[SECRET]"] * 2


def test_no_samples(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert secrets.train(secrets.labelled_strings(docs)) is None
    assert not secrets.secret_report(docs).count()
