"""Tests for catalog table selection, foreign key extraction and schema backups."""

import pytest

from rowcask.catalog import dependencies
from rowcask.catalog.definitions import SchemaBackup
from rowcask.catalog.selection import TableSelection, select_tables
from rowcask.errors import OptionError
from tests.support import assert_rows, create_df

CATALOG_COLUMNS = (
    "table_schema string, table_name string, table_type string, table_rows bigint, "
    "create_sql string, column_list array<struct<"
    "column_name: string, data_type: string, column_key: string, is_nullable: boolean>>"
)


def table(
    schema, name, table_type="BASE TABLE", n_rows=None, create_sql=None, columns=None
):
    return schema, name, table_type, n_rows, create_sql, columns


@pytest.fixture
def server(spark):
    names = ["a.t", "A.t", " b.t", "a.slow_log", "mysql.user", "mysql.slow_log"]
    tables = [table(*name.split(".")) for name in [*names, "performance_schema.t"]]
    return create_df(spark, [*tables, table("a", "v", "VIEW")], CATALOG_COLUMNS)


def test_all_databases_overrides_database_and_table_lists(server):
    selected_df = select_tables(
        server, TableSelection.parse("a", "no dot", all_databases=True)
    )
    expected = [
        ("a", "t"),
        ("A", "t"),
        (" b", "t"),
        ("a", "slow_log"),
        ("mysql", "user"),
    ]
    assert_rows(selected_df, expected, "table_schema", "table_name")


def test_selects_union_of_database_and_table_lists_without_trimming(server):
    selection = TableSelection.parse("a,b,mysql,a", "a.t,a.v,a.t,mysql.slow_log,x.y.z")
    expected = [
        ("a", "t", True, True, True),
        ("a", "slow_log", True, False, True),
        ("a", "v", False, True, False),
        ("mysql", "user", True, False, True),
        ("mysql", "slow_log", False, True, True),
        ("x", "y.z", False, True, False),
    ]
    assert_rows(select_tables(server, selection), expected)
    assert select_tables(server, TableSelection.parse()).isEmpty()


def test_rejects_unqualified_table_name():
    with pytest.raises(OptionError, match="films"):
        TableSelection.parse(tables="a.t,films")


def test_extracts_foreign_keys_from_constraint_lines_only(spark):
    def make_constraint(parent):
        return f"  CONSTRAINT `fk` FOREIGN KEY (`c`) REFERENCES {parent} (`id`),"

    lines = [
        make_constraint("`odd``name`"),
        make_constraint("`odd``name`"),
        make_constraint("`b`.`v1.cache`"),
        make_constraint("`child`"),
        make_constraint("`dropped`"),
        make_constraint("`view`"),
        make_constraint("decoy (`id`) REFERENCES `decoy`"),
        "  `c` int COMMENT 'see (x) REFERENCES `decoy` (id)',",
    ]
    tables = [
        table("a", "child", create_sql="\n".join(lines)),
        table("a", "odd`name"),
        table("b", "v1.cache"),
        table("a", "decoy"),
        table("a", "view", "VIEW"),
    ]
    edges_df = dependencies.extract_foreign_key_edges(
        create_df(spark, tables, CATALOG_COLUMNS)
    )
    assert_rows(
        edges_df,
        [(("a", "child"), ("a", "odd`name")), (("a", "child"), ("b", "v1.cache"))],
    )


def test_schema_backup_supports_lookup_and_reports_undefined_tables(
    spark, tmp_path, caplog
):
    tables = [table("a`", "t", create_sql="CREATE {x} 100%\n(...)"), table("a", "bare")]
    catalog_df = create_df(spark, tables, CATALOG_COLUMNS)
    backup = SchemaBackup(spark, tmp_path)
    settings = "/*!40101 SET NAMES binary*/;\n/*!40014 SET FOREIGN_KEY_CHECKS=0*/;\n"

    backup.write(catalog_df, use_database=False)
    assert backup.definition_of("a`", "t") == f"{settings}CREATE {{x}} 100%\n(...);\n"
    backup.write(catalog_df, add_drop_table=True)
    expected_prefix = f"USE `a```;\n{settings}DROP TABLE IF EXISTS `t`;\nCREATE"
    assert backup.definition_of("a`", "t").startswith(expected_prefix)

    assert backup.definition_of("a", "bare") is None
    assert_rows(backup.undefined_tables(), [("a", "bare")])
    assert "1 selected tables have no CREATE TABLE" in caplog.text
