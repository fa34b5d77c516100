"""Hand-built cases for request bodies, the request contract, file naming and report repair."""

from pyspark.sql import functions as F

from mixlab.operators import files, reports, rules
from mixlab.operators import requests as req
from mixlab.sources import requests as bodies

REQ_SCHEMA = "request_id long, sent_at timestamp, received_at timestamp, endpoint string, user_id string, client_ip string, body string"


def requests_df(spark, rows):
    full = [(i, None, None, ep, "API", None, b) for i, ep, b in rows]
    return spark.createDataFrame(full, REQ_SCHEMA)


def test_bodies_are_parsed_or_quarantined(spark):
    # Made-up request bodies for the test, including a cut-off one and wrong shapes.
    df = requests_df(
        spark,
        [
            (1, "/predict", '{"samples":[{"Cement":540,"Water":162,"Age":28,"Slag":null,"cement":1},{"Cement":"abc","Water":1.5e2,"Age":7}]}'),
            (2, "/predict", '{"samples":[{"Cement":540'),
            (3, "/predict", '{"samples":[1,2]}'),
            (4, "/predict", '[{"Cement":1}]'),
            (5, "/predict", '{"samples":[]}'),
            (1, "/predict", '{"samples":[{"Cement":540,"Water":162,"Age":28,"Slag":null,"cement":1},{"Cement":"abc","Water":1.5e2,"Age":7}]}'),
        ],
    )
    samples, bad = bodies.scan_json_samples(df)
    got = {(r.request_id, r.sample_no): r for r in samples.collect()}
    assert set(got) == {(1, 0), (1, 1)}
    assert got[(1, 0)].Cement == 540.0 and got[(1, 0)].Slag is None
    assert got[(1, 0)].present == ["Cement", "Water", "Age"]
    assert got[(1, 1)].Cement is None and got[(1, 1)].Water == 150.0
    assert sorted(r.request_id for r in bad.collect()) == [2, 3, 4]


def test_contract_defaults_and_reasons(spark):
    schema = "request_id long, endpoint string, sample_no int, " + ", ".join(
        f"{c} double" for c in ["Cement", "Slag", "FlyAsh", "Water", "Superplasticizer", "CoarseAggregate", "FineAggregate", "Age", "true_strength"]
    )
    rows = [
        (1, "/predict", 0, 540.0, None, None, 162.0, None, None, None, 28.0, None),
        (1, "/evaluate", 1, None, -1.0, None, 162.0, None, None, None, 0.5, None),
    ]
    out = {r.sample_no: r for r in rules.enforce_contract(spark.createDataFrame(rows, schema)).collect()}
    assert out[0].accepted and out[0].Slag == 0.0 and out[0].violations == []
    assert out[1].violations == ["missing_cement", "slag_negative", "age_below_1", "missing_true_strength"]


def test_usage_rows(spark):
    df = requests_df(spark, [(1, "/predict", "{}")]).withColumn("user_id", F.lit("dash-1"))
    r = req.usage_rows(df).first()
    assert r.user_type == "Dashboard" and r.ip_address == "Unknown"


def test_file_names_and_formats(spark):
    landed = spark.createDataFrame(
        [
            (1, "a", "https://x/y/file.CSV?x=1", None, None, None),
            (2, "a", "https://x/dl/123?v=2", 'attachment; filename="data.zip"', "application/octet-stream", None),
            (3, "a", "https://x/dl/", "inline", "application/PDF", None),
            (4, "a", "https://x/dl/thing", "attachment; filename=rep.xls", None, None),
            (5, "a", "https://x/dl/blob", None, "text/plain; charset=utf-8", None),
            (6, "a", "https://x/dl/blob", 'attachment; FileName="mix; batch 2.csv"; size=9', None, None),
            (7, "a", "https://x", None, None, None),
        ],
        "file_id long, source_name string, url string, content_disposition string, content_type string, members array<string>",
    )
    sources = spark.createDataFrame([("a", "base_a")], "source_name string, base string")
    got = {r.file_id: (r.file_name, r.format) for r in files.classify_files(landed, sources).collect()}
    assert got == {1: ("file.CSV", "csv"), 2: ("data.zip", "zip"), 3: ("base_a.bin", "pdf"), 4: ("rep.xls", "xls"), 5: ("blob", "csv"),
                   6: ("mix; batch 2.csv", "csv"), 7: ("base_a.bin", "unknown")}


def test_archive_member_choice(spark):
    landed = spark.createDataFrame(
        [
            (1, "t", 200, ["README.txt", "data/a.XLSX", "data/b.csv", "data/c.csv"]),
            (2, "f", 200, ["README.txt", "data/mix_set1.csv", "data/Mix_Set_2.xlsx"]),
            (3, "p", 200, ["x.csv", "report.PDF", "r2.pdf"]),
            (4, "t", 200, ["README.txt"]),
        ],
        "file_id long, source_name string, http_status int, members array<string>",
    )
    sources = spark.createDataFrame(
        [("t", "archive", None), ("f", "archive", r"(?i)\bmix_set_?2\.(csv|xlsx)$"), ("p", "pdf", None)],
        "source_name string, layout string, inner_regex string",
    )
    got = {r.file_id: (r.member, r.member_pos) for r in files.pick_archive_member(landed, sources).collect()}
    assert got == {1: ("data/b.csv", 2), 2: ("data/Mix_Set_2.xlsx", 2), 3: ("report.PDF", 1), 4: (None, None)}


def test_report_header_and_fit(spark):
    header = ["Serial No.", "Cement", "Fly\nAsh", "Water"] + [f"c{i}" for i in range(13)]
    data = [str(i) for i in range(17)]
    rows = [
        ("d", 0, 0, 0, ["Table 2", None, ""]),
        ("d", 0, 0, 1, header),
        ("d", 0, 0, 2, data),
        ("d", 1, 0, 0, header),
        ("d", 1, 0, 1, [None, ""] + data),
        ("d", 1, 1, 0, data),
        ("e", 0, 0, 0, data),
        ("e", 0, 0, 1, data),
    ]
    cells = spark.createDataFrame(rows, "doc string, page int, table_no int, row_no int, cells array<string>")
    roles = {(r.page, r.table_no, r.row_no): r.role for r in reports.split_header_rows(cells).collect()}
    assert roles == {(0, 0, 1): "header", (0, 0, 2): "data", (1, 0, 0): "repeat", (1, 0, 1): "data"}
    fitted = reports.fit_to_header(cells).orderBy("row_seq").collect()
    assert [r.row_seq for r in fitted] == [1, 2]
    assert fitted[0].header_names[2] == "Fly Ash" and fitted[1].values == data


def test_each_body_is_parsed_once_as_text_and_once_as_numbers(spark):
    requests = spark.createDataFrame([(1, '{"samples": []}')], "request_id long, body string").repartition(1)
    plan = bodies.parse_bodies(requests)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 2
