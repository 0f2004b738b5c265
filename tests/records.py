"""Plain-Python views of the captured log, for brute-force checks."""

import pyarrow.parquet as pq

import plain_model as pm


def distinct_messages(data_dir: str, topic: str | None = None) -> dict:
    """Position -> (ts, key text, value text), each position once."""
    t = pq.read_table(f"{data_dir}/credit_records.parquet").to_pydict()
    out = {}
    for i in range(len(t["offset"])):
        if topic is not None and t["topic"][i] != topic:
            continue
        pos = (t["topic"][i], t["partition"][i], t["offset"][i])
        k, v = t["key"][i], t["value"][i]
        ts = t["timestamp"][i].replace(tzinfo=None)
        out.setdefault(pos, (ts, None if k is None else k.decode("utf-8", "replace"), None if v is None else v.decode("utf-8", "replace")))
    return out


def parsed(data_dir: str, topic: str | None = None) -> dict:
    return {pos: (ts, pm.parse(v), v) for pos, (ts, _, v) in distinct_messages(data_dir, topic).items()}
