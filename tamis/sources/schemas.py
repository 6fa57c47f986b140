"""Explicit schemas for all raw tables. Schemas are never inferred from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SCHEMAS = {
    "ventes": """
        id_transaction string, date_vente string, region string, boutique string, produit string,
        categorie string, prix_unitaire string, quantite double, mode_paiement string,
        recu_le timestamp_ntz""",
    "regions_ref": "region string, zone string, superficie_km2 int",
    "stocks": "id_comptage bigint, boutique string, produit string, unites int",
    "meteo": """
        station string, jour date, temp_moy_c double, humidite_pct double, precip_mm double,
        vent_ms double""",
    "menages": """
        id_menage string, region string, milieu string, taille_menage int, age_chef double,
        sexe_chef string, education_chef string, revenu_mensuel_fcfa double,
        depenses_mensuelles_fcfa double, acces_electricite string, acces_internet string,
        utilise_mobile_money string""",
    "etudiants": """
        id_etudiant string, filiere string, sexe string, heures_etude_semaine double,
        tutorat string, note_controle_continu double, note_examen double, admis string""",
    "clients_mobile": """
        id_client string, nb_transactions_mois double, montant_moyen_fcfa double,
        part_montant_recu double, part_paiement_marchand double, anciennete_mois double,
        age double, segment_reel string""",
    "fichiers_enquete": """
        id_fichier bigint, nom_fichier string, recu_le timestamp_ntz, contenu binary""",
    "reponses_api": "id_reponse bigint, recu_le timestamp_ntz, corps string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


class SchemaMismatch(ValueError):
    """Raised when a table's columns do not match its declared schema."""


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select columns in declared order; raise if any is missing, extra or of the wrong type."""
    schema = StructType.fromDDL(SCHEMAS[table])
    expected = {(field.name, field.dataType.simpleString()) for field in schema}
    actual = set(df.dtypes)
    if actual != expected:
        raise SchemaMismatch(
            f"{table}: lacks {sorted(expected - actual)}, has instead {sorted(actual - expected)}"
        )
    return df.select(*schema.names)
