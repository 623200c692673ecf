"""Each query of the library against the SQL statement of its result, run by DuckDB over the same tables.

Runs on the smallest scale and on the ``odd`` tables (nulls, repeated rows
and repeated keys).
"""

import pytest

from rivulet.plans import keyed, words
from support import duck

JSON_COLUMNS = ("data", "profile", "value_json", "key_json", "msg_value")
ORDERED = {words.word_count_having_sorted}


@pytest.fixture(scope="module")
def connections(sf_small, odd_dir):
    return {"sf0.001": (sf_small, duck(sf_small)), "odd": (odd_dir, duck(odd_dir))}


def test_every_table_is_read_from_the_folder(spark, sf_small, sf_mid):
    # The same job over two scales must see different data: nothing is baked in.
    small = keyed.map_double_values(spark, sf_small).count()
    larger = keyed.map_double_values(spark, sf_mid).count()
    assert larger > small > 0
