import re
from pathlib import Path

from tallyline import llm


def test_readme_examples_run(spark, tiny_dir, out):
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    examples = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    assert examples
    for example in examples:
        exec(example, {"spark": spark, "data_dir": tiny_dir, "output_dir": out})
