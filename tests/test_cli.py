import os
import tempfile


def test_command_line_load(spark, data_dir, capsys):
    from intake.__main__ import main

    lake = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "lake")
    code = main([os.path.join(data_dir, "sf0.001"), "--dataset", "shipment", "--lake", lake, "--seed-control"])
    out = capsys.readouterr().out
    assert code == 0 and "shipment: " in out and f"lake: {lake}" in out
    # a rerun on the same lake finds nothing pending
    assert main([os.path.join(data_dir, "sf0.001"), "--dataset", "shipment", "--lake", lake]) == 0
    assert "shipment: " not in capsys.readouterr().out
