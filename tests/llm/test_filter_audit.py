"""The filter audit against a run of the filters one after the other. Odd rows are made up for the tests."""

import re
from collections import Counter
from itertools import permutations


from starmart.llm import filter_audit, queries
from starmart.llm.scratch import Scratch
from tests.conftest import sf_dir


def brute_force(docs, labels):
    """docs: id, part, text; labels: id -> (good, toxic)."""
    smallest = {}
    for i, _, text in docs:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    rows = []
    for i, part, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and smallest[text] < i}
        rows.append((part or "", {k for k, v in fails.items() if v}, *labels.get(i, (0, 0))))
    out = {}
    for part in {r[0] for r in rows}:
        own, total = [r for r in rows if r[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                total[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[1] for r in own) - len(gone), sum(r[1] == {f} for r in own),
                    sum(r[2] for r in gone), sum(r[3] for r in gone)]
        for (p, order, step), v in out.items():
            if p == part:
                v.append(total[order[step - 1]])
    return out


def as_dict(report):
    return {tuple(r[:3]): list(r[3:]) for r in report.collect()}


def test_audit_of_documents(spark):
    folder = sf_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text").collect()
    labels = {r.doc_id: (r.quality == 1, r.toxic == 1) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    report = queries.filter_interactions(spark, folder)
    assert report.count() == 600 * len({d.lang or "" for d in docs})
    assert as_dict(report) == brute_force(docs, labels)


def test_audit_of_odd_rows(spark):
    long = " ".join(f"w{k}" for k in range(100))
    rows = [(1, None, None), (2, "", ""), (3, "en", long), (4, "de", long), (4, "de", long), (None, "en", long),
            (5, "en", long + " w99"), (6, "en", "ABC é x"), (7, "en", "100% \x0b\x1c one\x1ctwo\ntwo"),
            (8, "en", "same " * 40000), (9, None, " \t\n"), (-1, "fr", "éÉ" * 7)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, lang string, text string, n int")
    labels = spark.createDataFrame([(3, 1, 0), (4, None, 1), (4, 1, None), (None, 1, 1), (7, 0, 1)],
                                   "doc_id long, quality int, toxic int")
    want = brute_force(rows, {3: (1, 0), 4: (1, 1), 7: (0, 1)})
    assert as_dict(filter_audit.audit_filters(docs, labels)) == want
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
    assert as_dict(filter_audit.audit_filters(docs, labels.limit(0))) == brute_force(rows, {})


def test_matrix_counts_every_word_in_its_column(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 50)
    texts = {k: " ".join(f"w{j % 7}" for j in range(k)) for k in range(30)}
    docs = spark.createDataFrame([(k, "", t) for k, t in texts.items()], "doc_id long, part string, text string")
    shards, columns, dictionary = filter_audit.term_matrix(docs, Scratch(spark, "test"), "#")
    words = {r.column: r.word for r in dictionary.collect()}
    assert sorted(words) == list(range(7))
    got = {}
    for s in shards.join(columns, "shard", "left").collect():
        for doc, a, b in zip(s.docs, [0, *s.row_ends], s.row_ends):
            got[doc.doc_id] = {words[s.columns[t]]: c for t, c in zip(s.terms[a:b], s.counts[a:b])}
    assert got == {k: dict(Counter(t.split())) for k, t in texts.items()}
