"""The raw-line ingest against a plain-Python reading of the same lines."""

import csv
import os

import pyarrow.parquet as pq

from nextproduct.config import EXTRACT_HEADER, MISSING_TOKENS
from nextproduct.sources import staging as G

HEADER = ";".join(EXTRACT_HEADER)


def python_reading(lines):
    """(kept rows, rejects) by the csv module, one line at a time."""
    seen, by_file = set(), {}
    for f, n, raw in lines:
        if (f, n) in seen:
            continue
        seen.add((f, n))
        text = bytes(raw).decode("latin-1")
        if text.endswith("\r"):
            text = text[:-1]
        by_file.setdefault(f, {})[n] = text
    kept, rejects = {}, {}
    for f, rows in by_file.items():
        header = next(csv.reader([rows[1]], delimiter=";"))
        for n, text in rows.items():
            if n == 1:
                continue
            if text == "":
                rejects[(f, n)] = ("blank", 0)
                continue
            fields = next(csv.reader([text], delimiter=";"))
            if len(fields) > len(header):
                rejects[(f, n)] = ("too_many_fields", len(fields))
                continue
            values = {}
            for src, out in EXTRACT_HEADER.items():
                i = header.index(src) if src in header else None
                v = fields[i] if i is not None and i < len(fields) else None
                values[out] = None if v in MISSING_TOKENS else v
            c = values["customer_id"]
            values["customer_id"] = int(c.strip()) if c is not None and c.strip().lstrip("+-").isdigit() else None
            kept[(f, n)] = tuple(values[c] for c in EXTRACT_HEADER.values())
    return kept, rejects


def _lines_df(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no bigint, raw binary")


# Made-up extract lines: quoting, carriage returns, blank, long and short lines, missing tokens.
CRAFTED = [
    ("a.csv", 1, HEADER + "\r"),
    ("a.csv", 2, '1;p1;"Site; combo";Ativo;19,90;2017-01-01;;;;;Mensal\r'),
    ("a.csv", 3, ""),
    ("a.csv", 4, "2;p2;Email;Ativo;10,00;2017-01-02;;;;;Anual;"),
    ("a.csv", 5, "3;p3;Voz"),
    ("a.csv", 6, "x4;NA;NULL;N/A;nan;2017-01-02;;;;;-1.#IND"),
    ("a.csv", 6, "x4;NA;NULL;N/A;nan;2017-01-02;;;;;-1.#IND"),
    ("b.csv", 1, HEADER),
    ("b.csv", 2, " 5 ;p5;Gest\xe3o;Ativo;10,00;2017-01-02;;;;;Mensal;extra"),
    ("b.csv", 3, "6;p6;Gest\xe3o;Ativo;10,00;2017-01-02;;;;;Mensal"),
]


def test_merging_small_files_does_not_rewrite_a_large_table(spark, tmp_path):
    """Made-up rows: a file of 5,000 subscriptions, then files that change one and add one each."""
    kinds = ("subscription_id string, customer_id bigint, product string, status string, monthly_price string, installed_at string, "
             "billing_period string, source_file string, line_no bigint, extracted_at timestamp_ntz, spare_field string")
    line = lambda f, n, s: (s, n, "Email", "Ativo", f"{n},00", "2017-01-01", "Mensal", f, n, None, None)
    data = [line("f0", n, f"s{n}") for n in range(5000)] + [line(f"f{k}", n, s) for k in range(1, 7) for n, s in ((1, "s7"), (2, f"new{k}"), (3, None))]
    rows = spark.createDataFrame(data, kinds)
    root = str(tmp_path)
    for again in (rows, rows.where("source_file > 'f4'")):
        G.upsert_files(again, root)
        table = {r.subscription_id: (r.source_file, r.line_no) for r in G.read_current(spark, root).collect()}
        assert len(table) == 5006 and table["s7"] == ("f6", 1) and table["s8"] == ("f0", 8) and table["new3"] == ("f3", 2)
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{root}/current").count() < 5100


def test_ingest_of_many_files_takes_a_bounded_number_of_jobs(spark, tmp_path):
    """Made-up files of one line each; a stop in between loses nothing."""
    rows = [(f"f{k:02d}", n, bytearray(t.encode())) for k in range(20) for n, t in ((1, HEADER), (2, f"{k};p{k};Voz"))]
    lines, done = _lines_df(spark, rows), str(tmp_path / "done")
    assert G.ingest_by_file(lines, str(tmp_path / "parsed"), done, max_files=1) == ["f00"]
    assert len(G.ingest_by_file(lines, str(tmp_path / "parsed"), done)) == 19
    assert sorted(r.customer_id for r in G.read_staging(spark, str(tmp_path / "parsed")).collect()) == list(range(20))
    # Every job adds its marks in one go, in files that share the job's id.
    marks = {f.split("-", 2)[2] for f in os.listdir(done) if f.startswith("part-")}
    assert len(marks) <= 1 + G.JOBS
