import re
from pathlib import Path

from tallyline.catalog import JOBS

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_readme_lists_every_job():
    assert [name for name in JOBS if f"`{name}`" not in README] == []


def test_readme_examples_run(spark, tiny_dir, tmp_path, out):
    examples = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    assert examples
    for example in examples:
        exec(
            example,
            {
                "spark": spark,
                "data_dir": tiny_dir,
                "suite_dir": str(tmp_path),
                "output_dir": out,
            },
        )
