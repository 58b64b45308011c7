"""End-to-end CLI test, from dump through restore."""

from rowcask.cli import DAMAGE_FOUND, FAILED, OK, main
from rowcask.sources.parquet import read_table
from rowcask.storage.stored_table import StoredTable
from tests.support import data_dir, collect_rows


def test_dump_verify_audit_restore_and_salvage(spark, tmp_path, capsys):
    dump_dir = tmp_path / "dump"
    args_file = tmp_path / "settings"
    args_file.write_text(
        f"--parquet={data_dir('sf0.001')}\n--schema=shop\n--chunk-size=5\n"
    )
    command = [
        "dump",
        f"@{args_file}",
        "--chunk-size=1000",
        f"--destination={dump_dir}",
    ]
    command += ["--tables=shop.rentals", "--key=rentals=rental_id"]
    rentals = collect_rows(read_table(spark, data_dir("sf0.001"), "rentals"))

    assert main([*command, "--dry-run"]) == OK
    assert capsys.readouterr().out == "   2 -> `shop`.`rentals`\n"
    assert main(command) == main([*command, "--dry-run", "--execute"]) == FAILED
    assert main(["verify", str(dump_dir)]) == main(["audit", str(dump_dir)]) == FAILED
    assert not dump_dir.exists()

    assert main([*command, "--execute"]) == OK
    assert main(["verify", str(dump_dir)]) == main(["audit", str(dump_dir)]) == OK
    assert main(["restore", str(dump_dir), f"{tmp_path}/tables"]) == OK
    assert (
        collect_rows(StoredTable(spark, tmp_path / "tables/shop.rentals").read())
        == rentals
    )

    (dump_dir / "shop.rentals-thread9.sql").write_text("(made up and broken\n")
    assert main(["verify", str(dump_dir)]) == DAMAGE_FOUND
    assert (
        main(["salvage", str(dump_dir), "shop.rentals", f"{tmp_path}/saved"])
        == DAMAGE_FOUND
    )
    assert collect_rows(StoredTable(spark, tmp_path / "saved/rows").read()) == rentals
