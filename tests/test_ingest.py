import datetime as dt
import io
import zipfile

import pandas as pd
import pytest

from portlake.plans import reports
from tests.helpers import assert_same_rows, rows_of_spark

BERTH_HEADER = "IDAtracacao;CDTUP;Porto Atracação;Mes"


def _zip(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def landing_fixture():
    # made-up archives covering the damaged-landing cases
    t = dt.datetime(2024, 1, 1)
    files = {
        "landing/d1/2021_Atracacao.zip": _zip({"2021Atracacao.txt": ("\ufeff" + BERTH_HEADER + "\n"
                                                "1;BRAAA;Porto A;jan\n2;BRAAA;Porto B;fev\n3;BRBBB;NA;mar\n").encode()}),
        "landing/d1/2022_Atracacao.zip": _zip({
            "2022Atracacao.txt": ("Mes;Extra;IDAtracacao;CDTUP;Porto Atracação\n"
                                  "abr;x;4;BRAAA;P\nmai;y;5;BRAAA;Q\njun;z;6;BRCCC;R\njul;w;7;BRCCC;\n").encode(),
            "notes.txt": b"not data\n"}),
        "landing/d1/2023_Atracacao.zip": _zip({"2023ATRACACAO.txt": (BERTH_HEADER + "\n"
                                               '8;BRAAA;"Porto; com ponto";ago\n'
                                               '9;BRAAA;"Diz ""oi""\nsegunda linha";set\n').encode()}),
        "landing/d1/2021_Carga.zip": _zip({"2021Carga.txt": ("IDCarga;CDMercadoria;TEU\n"
                                           "10;0201;1\n11;2601;N/A\n12;0201;2\n13;2601;3\n14;0001;\n").encode()}),
        "landing/d1/2022_Carga.zip": _zip({"2022Carga.txt": b""}),
        "landing/d1/2023_Carga.zip": b"this is not a zip archive",
        "landing/d1/2021_Outro.zip": _zip({"2021Outro.txt": b"a;b\n1;2\n"}),
        "landing/d1/2020_carga.zip": _zip({"2020carga.txt": b"IDCarga\n1\n"}),
        "landing/d1/2020_Carga.ZIP": _zip({"2020Carga.txt": b"IDCarga\n1\n"}),
    }
    return [(p, t + dt.timedelta(minutes=i), len(c), c) for i, (p, c) in enumerate(files.items())]


@pytest.fixture
def fixture_files(spark):
    return spark.createDataFrame(
        landing_fixture(), "path string, modificationTime timestamp_ntz, length bigint, content binary")


def _pandas_long_rows(files_pdf):
    """Brute-force reading of every selected member with pandas' CSV reader."""
    out = []
    for row in files_pdf.itertuples(index=False):
        name = row.path.rsplit("/", 1)[-1]
        if not name.endswith(".zip"):
            continue
        dataset = "atracacao" if "Atracacao" in name else "carga" if "Carga" in name else None
        if dataset is None:
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(row.content))
        except zipfile.BadZipFile:
            continue
        year = int(name[:4]) if name[:4].isdigit() else None
        for info in zf.infolist():
            base = info.filename.rsplit("/", 1)[-1]
            if not (base.endswith(".txt") and dataset in base.lower()) or info.file_size == 0:
                continue
            frame = pd.read_csv(io.BytesIO(zf.read(info)), sep=";", dtype=str,
                                encoding="utf-8-sig", keep_default_na=True)
            for i, rec in enumerate(frame.itertuples(index=False), start=1):
                for field, value in zip(frame.columns, rec):
                    out.append((dataset, year, row.path, info.filename, i, field,
                                None if pd.isna(value) else value))
    return out


def test_spark_csv_reader_aligns_headers_and_keeps_quotes(spark, tmp_path):
    # made-up text members written as plain files
    from portlake.sources.delimited import read_delimited
    a = tmp_path / "a.txt"
    b = tmp_path / "b.txt"
    a.write_text("\ufeffIDCarga;CDMercadoria;TEU\n1;0201;N/A\n2;\"a;b\";\"x\"\"y\"\n", encoding="utf-8")
    b.write_text("TEU;IDCarga;Extra\n3;9;z\n\"4\n5\";8;\n", encoding="utf-8")
    df = read_delimited(spark, [str(a), str(b)])
    rows = sorted(rows_of_spark(df.select("IDCarga", "CDMercadoria", "TEU", "Extra")))
    assert rows == [("1", "0201", None, None), ("2", "a;b", 'x"y', None),
                    ("8", None, "4\n5", None), ("9", None, "3", "z")]


def test_catalog_table_recreate(spark, tmp_path):
    from portlake.operators.facts import BERTHING_FACT_SCHEMA
    from portlake.sources.lake import recreate_catalog_table
    recreate_catalog_table(spark, "berthing_facts_probe", BERTHING_FACT_SCHEMA, str(tmp_path / "t"))
    recreate_catalog_table(spark, "berthing_facts_probe", BERTHING_FACT_SCHEMA, str(tmp_path / "t2"))
    table = spark.table("berthing_facts_probe")
    assert table.count() == 0 and table.schema.fieldNames() == BERTHING_FACT_SCHEMA.fieldNames()


def table(spark, files):
    return spark.createDataFrame([(f"landing/{n}", t, len(c), c) for n, (t, c) in files.items()],
                                 "path string, modificationTime timestamp_ntz, length bigint, content binary")


CALLS = "IDAtracacao;Ano;Mes;UF;DataChegada;DataAtracacao;DataDesatracacao\n"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_from_archives_equals_one_built_from_pandas_rows(spark, data_root, folder):
    from portlake.functions import lake_name
    from portlake.operators import facts, report
    tables = f"{data_root}/{folder}"
    files_pdf = pd.read_parquet(f"{tables}/landing_files.parquet").set_index("path")
    calls = {}
    for dataset, _, path, member, line, field, value in _pandas_long_rows(files_pdf.reset_index()):
        if dataset == "atracacao":
            calls.setdefault((path, member, line), {})[lake_name(field)] = value
    newest, kept = {}, {}
    for (path, _, _), row in calls.items():
        call = (row.get("IDAtracacao") or "").strip()
        if call.lstrip("+-").isdigit():
            newest[call] = max(newest.get(call, (pd.Timestamp.min, "")), (files_pdf.loc[path, "modificationTime"], path))
            kept.setdefault((call, path), []).append(row)
    names = sorted({c for row in calls.values() for c in row})
    rows = [[row.get(c) for c in names] for (call, path), found in kept.items() if newest[call][1] == path for row in found]
    built, _ = facts.build_berthing_facts(spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in names)))
    assert rows
    assert_same_rows(rows_of_spark(reports.archives_to_report(spark, tables)), rows_of_spark(report.monthly_report(built)), ordered=True)
