"""Shared loader and column names for the student exam results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tamis.functions.columns import recode
from tamis.functions.numeric import finite_or_null
from tamis.sources.tables import read_table

KEY = "id_etudiant"
PROGRAMME = "filiere"
HOURS = "heures_etude_semaine"
COURSEWORK = "note_controle_continu"
EXAM = "note_examen"

YES, NO = "Oui", "Non"


def load_students(spark: SparkSession, source: str) -> DataFrame:
    """Load the students table, replacing non-finite hours and marks with null."""
    raw = read_table(spark, source, "etudiants")
    return raw.withColumns(
        {name: finite_or_null(name) for name in (HOURS, COURSEWORK, EXAM)}
    )


def parse_yes_no(column: str) -> Column:
    """Convert a yes/no column to boolean, mapping any other value to null."""
    return recode(column, {YES: True, NO: False})
