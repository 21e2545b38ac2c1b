"""Strict parsing of JSON text that arrives in a string column.

``from_json`` stops reading where the first value ends, so text with something
after it would pass as valid. Here the text is put into an array in front of an
end mark, and counts only if the mark is the very next element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false"}
_END = "end_of_text"


def _only_value(text: Column, schema: str, mark: str, is_end) -> Column:
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f",{mark}]")), f"array<{schema}>", _STRICT)
    # The array around it makes Spark parse once, however often the lambda looks.
    return F.get(F.transform(F.array(parsed), lambda a: F.when(
        (F.size(a) == 2) & is_end(F.get(a, F.lit(1))) & ~F.coalesce(is_end(F.get(a, F.lit(0))), F.lit(False)),
        F.get(a, F.lit(0)))), F.lit(0))


def json_object(text: Column, fields: str) -> Column:
    """The object that ``text`` consists of, as a struct of ``fields``; null for anything else."""
    return _only_value(text, f"struct<{fields}, {_END}: string>", f'{{"{_END}":"1"}}', lambda x: x[_END] == "1")


def json_elements(text: Column) -> Column:
    """The elements, each as text, of the array that ``text`` consists of; null for anything else."""
    return _only_value(text, "array<string>", f'["{_END}"]', lambda x: F.get(x, F.lit(0)) == _END)
