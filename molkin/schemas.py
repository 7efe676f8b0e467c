"""Schemas of the input tables and the data mart."""

from collections.abc import Mapping

Columns = Mapping[str, str]

TIE_FLAG = "has_duplicates_of_last_largest_score"

MOLECULE_FIELDS = (
    "molecule_id",
    "pref_name",
    "molecule_type",
    "max_phase",
    "first_approval",
    "oral",
    "molecule_hierarchy",
    "molecule_synonyms",
    "molecule_structures",
    "molecule_properties",
)

LOOKUP_FIELDS = ("entity_id", "entity_type", "status", "last_active", "resource_url")

# Keys of a molecule's structure object.
STRUCTURE_COLUMNS: Columns = {
    "canonical_smiles": "string",
    "molfile": "string",
    "standard_inchi": "string",
    "standard_inchi_key": "string",
}

# Keys of a molecule's property object, mapped to their Spark SQL types.
PROPERTY_COLUMNS: Columns = {
    "alogp": "double",
    "aromatic_rings": "int",
    "cx_logd": "double",
    "cx_logp": "double",
    "cx_most_apka": "double",
    "cx_most_bpka": "double",
    "full_molformula": "string",
    "full_mwt": "double",
    "hba": "int",
    "hba_lipinski": "int",
    "hbd": "int",
    "hbd_lipinski": "int",
    "heavy_atoms": "int",
    "molecular_species": "string",
    "mw_freebase": "double",
    "mw_monoisotopic": "double",
    "np_likeness_score": "double",
    "num_lipinski_ro5_violations": "int",
    "num_ro5_violations": "int",
    "psa": "double",
    "qed_weighted": "double",
    "ro3_pass": "string",
    "rtb": "int",
}

NUMERIC_PROPERTIES = tuple(
    name for name, dtype in PROPERTY_COLUMNS.items() if dtype != "string"
)

INPUT_TABLES: Mapping[str, Columns] = {
    "api_pages": {
        "fetch_id": "bigint",
        "endpoint": "string",
        "page_offset": "bigint",
        "page_limit": "int",
        "attempt": "int",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "molecule_raw": {
        "load_seq": "bigint",
        "loaded_at": "timestamp",
        **dict.fromkeys(MOLECULE_FIELDS, "string"),
    },
    "id_lookup": dict.fromkeys(LOOKUP_FIELDS, "string"),
    "molecule_dictionary": dict.fromkeys(
        ("molecule_id", "pref_name", "molecule_type", "max_phase", "parent_id"),
        "string",
    ),
    "compound_structures": {"molecule_id": "string", **STRUCTURE_COLUMNS},
    "compound_properties": {"molecule_id": "string", **PROPERTY_COLUMNS},
    "fingerprints": {
        "molecule_id": "string",
        "fingerprint": "string",
        "chunk_no": "bigint",
        "written_at": "timestamp",
    },
    "probes": {"probe_no": "bigint", "source_id": "string", "fingerprint": "string"},
    "input_files": {
        "file_name": "string",
        "uploaded_at": "timestamp",
        "content": "binary",
    },
    "score_rows": {
        "source_id": "string",
        "target_id": "string",
        "score": "double",
        "run_id": "bigint",
        "written_at": "timestamp",
    },
    "molecule_similarities": {
        "source_id": "string",
        "target_id": "string",
        "tanimoto_similarity": "double",
        TIE_FLAG: "boolean",
        "loaded_at": "timestamp",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
}

# The mart's molecule dimension.
DIMENSION_COLUMNS: Columns = {
    "molecule_key": "bigint",
    "molecule_id": "string",
    "molecule_type": "string",
    "mw_freebase": "double",
    "alogp": "double",
    "psa": "double",
    "cx_logp": "double",
    "molecular_species": "string",
    "full_mwt": "double",
    "aromatic_rings": "double",
    "heavy_atoms": "double",
}

# The mart's similarity fact table.
FACT_COLUMNS: Columns = {
    "similarity_key": "bigint",
    "source_molecule_key": "bigint",
    "target_molecule_key": "bigint",
    "tanimoto_similarity": "double",
    TIE_FLAG: "boolean",
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
