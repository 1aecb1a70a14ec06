"""SQL for array work that has no built-in function. The pieces nest inside lambda expressions."""


def map_adjacent_pairs_sql(array: str, body: str) -> str:
    """One value per two successive elements. `body` sees the later element `b` and the earlier one's index `i`."""
    return f"transform(slice({array}, 2, greatest(size({array}) - 1, 0)), (b, i) -> {body})"


def select_fields_sql(array: str, *fields: str) -> str:
    """An array of structs with only some of its fields. Unlike `transform`, this runs in generated code."""
    return f"arrays_zip({', '.join(f'{array}.{field}' for field in fields)})"


def drop_consecutive_duplicates_sql(array: str, *fields: str) -> str:
    """The array without the elements that equal the one before them in the given fields."""
    differs = " OR ".join(f"_e.{field} != {array}[_i - 1].{field}" for field in fields)
    return f"filter({array}, (_e, _i) -> _i = 0 OR {differs})"


def count_leading_sql(array: str, field: str, test: str) -> str:
    """By binary search, how many elements pass a test such as '< 3'. Those that pass must come first."""
    return f"""aggregate(
        sequence(int(log2(size({array}) + 1)), 0, -1), 0,
        (_n, _bit) -> if(get({array}, _n + shiftleft(1, _bit) - 1).{field} {test}, _n + shiftleft(1, _bit), _n))"""


def fingerprint_sql(values: str) -> str:
    """A 128-bit hash that stands in for wide values, such as whole lines, as a join or group key."""
    halves = (f"lpad(hex(xxhash64({seed}, {values})), 16, '0')" for seed in (1, 2))
    return f"unhex(concat({', '.join(halves)}))"
