"""Landed export files are read by their own headers, and lines of another width are refused."""

import pytest

from sondage.sources.exports import scan_submissions


def _land(root, name, text):
    folder = root / "form_id=7" / "is_deleted=false" / "export_mode=full" / "exported_at=2024-02-01 06%3A00%3A00"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text)


def test_layouts_line_up_whatever_their_width(spark, tmp_path):
    wide = [f"q{k}" for k in range(200)]
    _land(tmp_path, "a.csv", "seq,a,b\n1,\"x, \"\"y\"\"\nz\",\n2,\"\",seq\n")
    _land(tmp_path, "b.csv", ",".join(["seq", "b", *wide]) + "\n" + ",".join(["3", "v", *wide]) + "\n")
    out = {r.seq: r for r in scan_submissions(spark, str(tmp_path)).collect()}
    assert (out[1].a, out[1].b, out[2].a, out[2].b) == ('x, "y"\nz', None, "", "seq")
    assert (out[3].a, out[3].b, out[3].q199, out[1].q0, out[3].form_id) == (None, "v", "q199", None, 7)


@pytest.mark.parametrize("line", ["1,x", "1,x,y,z", "1,x,y,"])
def test_short_and_long_lines_fail(spark, tmp_path, line):
    _land(tmp_path, "a.csv", f"seq,a,b\n{line}\n")
    out = scan_submissions(spark, str(tmp_path))
    with pytest.raises(Exception, match="(?i)malformed"):
        out.select("seq").collect()
