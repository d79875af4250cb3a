"""CSV exports keep every value."""

from tests.conftest import assert_matches_sql, data_dir, rows_of
from trellis.plans import clinical
from trellis.sources.tables import read_table
from trellis.sources.text_files import read_export, write_export


def test_odd_values_survive(spark, tmp_path):
    texts = [None, "", " ", " a ", '"', '""', 'a"b', "a,b", "\\", '\\"', "a\\,b", "x\ny", "x\r\ny", "x\ry", "\n", "\r", "NA", "null", "#no comment", "01400", "é\t", "'"]
    rows = [(9007199254740993 + i, t, 0.1 + i, texts[-i]) for i, t in enumerate(texts)] + [(None, None, None, None)]
    schema = "id bigint, a string, x double, b string"
    write_export(spark.createDataFrame(rows, schema).repartition(3), str(tmp_path / "out"))
    assert rows_of(read_export(spark, str(tmp_path / "out"), schema)) == rows_of(spark.createDataFrame(rows, schema))


def test_study_from_exports(spark, tmp_path):
    folder = data_dir("odd")
    for name, schema in clinical.EXPORTS.items():
        table = read_table(spark, folder, name)
        write_export(table, str(tmp_path / name))
        back = read_export(spark, str(tmp_path / name), schema)
        assert back.exceptAll(table).isEmpty() and table.exceptAll(back).isEmpty()
    cohort = clinical.mortality_study_from_exports(spark, str(tmp_path))
    assert_matches_sql(cohort, clinical.MORTALITY_COHORT_SQL, folder, list(clinical.EXPORTS))
