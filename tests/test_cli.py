"""The command line runs a job over a tables folder and writes under --out-root."""

from pricewell import __main__ as cli
from pricewell.sources import snapshots
from tests.helpers import tables_dir


def test_cli_runs_a_repricing_job(spark, tmp_path, capsys):
    out_root = str(tmp_path / "cli")
    cli.main(["reprice_recent_products", tables_dir("sf0.001"), "--out-root", out_root, "--show", "2"])
    printed = capsys.readouterr().out
    assert "product_id" in printed and "new_price" in printed
    assert snapshots.committed_versions(spark, f"{out_root}/products")
