"""Builds small snapshot folders of input tables for tests.

All patients, conditions and providers here are made up for the tests.
"""

from __future__ import annotations

import datetime
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

T0 = datetime.datetime(2026, 3, 1, 12, 0, 0)


def bundle(*resources, btype="collection", extra_entries=()):
    entries = [{"fullUrl": f"urn:uuid:{r.get('id')}", "resource": r} for r in resources]
    return json.dumps({"resourceType": "Bundle", "type": btype, "entry": entries + list(extra_entries)})


def patient(pid, gender=None, birth=None, **extra):
    r = {"resourceType": "Patient", "id": pid, "name": [{"family": f"Family{pid}", "given": ["Test"]}]}
    if gender is not None:
        r["gender"] = gender
    if birth is not None:
        r["birthDate"] = birth
    r.update(extra)
    return r


def condition(cid, subject, code=None, status="active", onset=None, **extra):
    r = {
        "resourceType": "Condition",
        "id": cid,
        "clinicalStatus": {"coding": [{"system": "http://example.org/clinical", "code": status}]},
        "code": {"coding": [] if code is None else [{"system": "http://example.org/sct", "code": code}]},
        "subject": {"reference": subject},
    }
    if onset is not None:
        r["onsetDateTime"] = onset
    r.update(extra)
    return r


def concept_rows(*rows):
    """(concept_id, name, code[, vocabulary]) tuples as vocabulary rows."""
    out = []
    for r in rows:
        cid, name, code = r[:3]
        vocab = r[3] if len(r) > 3 else "SNOMED"
        out.append(dict(concept_id=cid, concept_name=name, domain_id="Condition", vocabulary_id=vocab,
                        concept_class_id="Disorder", standard_concept="S", concept_code=code,
                        valid_start_date=19700101, valid_end_date=20991231, invalid_reason=None))
    return out


def write_snapshot(folder, files, dirs, loose=(), concepts=(), landed=(), tracking=()):
    """``files``: {path: body} or {path: (body, modified_at)}."""
    os.makedirs(folder, exist_ok=True)
    paths, bodies, times = [], [], []
    for i, (path, value) in enumerate(sorted(files.items())):
        body, when = value if isinstance(value, tuple) else (value, T0 + datetime.timedelta(minutes=i))
        paths.append(path)
        bodies.append(body)
        times.append(when)
    pq.write_table(pa.table({"path": pa.array(paths, pa.string()), "body": pa.array(bodies, pa.string()),
                             "modified_at": pa.array(times, pa.timestamp("us"))}),
                   os.path.join(folder, "bundle_files.parquet"))
    names = list(dirs) + list(loose)
    pq.write_table(pa.table({"entry_name": pa.array(names, pa.string()),
                             "is_dir": pa.array([True] * len(dirs) + [False] * len(loose))}),
                   os.path.join(folder, "root_listing.parquet"))
    concept_schema = pa.schema([("concept_id", pa.int64()), ("concept_name", pa.string()), ("domain_id", pa.string()),
                                ("vocabulary_id", pa.string()), ("concept_class_id", pa.string()),
                                ("standard_concept", pa.string()), ("concept_code", pa.string()),
                                ("valid_start_date", pa.int32()), ("valid_end_date", pa.int32()),
                                ("invalid_reason", pa.string())])
    pq.write_table(pa.Table.from_pylist(list(concepts), concept_schema), os.path.join(folder, "concept_seed.parquet"))
    landed_schema = pa.schema([("object_key", pa.string()), ("body", pa.string()), ("written_at", pa.timestamp("us"))])
    pq.write_table(pa.Table.from_pylist(list(landed), landed_schema), os.path.join(folder, "landed_objects.parquet"))
    tracking_schema = pa.schema([("batch_name", pa.string()), ("landed", pa.bool_()), ("landed_at", pa.timestamp("us")),
                                 ("loaded", pa.bool_()), ("loaded_at", pa.timestamp("us"))])
    pq.write_table(pa.Table.from_pylist(list(tracking), tracking_schema), os.path.join(folder, "batch_tracking.parquet"))
    return folder
