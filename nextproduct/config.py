"""Business constants of the recommender, kept in one frozen object.

The defaults are the rules of the subscription business the recommender
serves. Text values are stored in Unicode NFC, the form the extracts are
written in.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, field


def _nfc(values):
    return tuple(unicodedata.normalize("NFC", v) for v in values)


# Status texts that count as an active subscription, compared as exact text.
ACTIVE_STATUSES = _nfc(["Ativo", "Atendido", "Em ativação", "Aguardando ativação"])

# Retired or out-of-scope products dropped before histories are built.
EXCLUDED_PRODUCTS = _nfc(
    ["Descontinuados", "Parcerias", "One Drive", "STREAMING_AUDIO_VIDEO", "Orago", "WR"]
)

# The one product spelling variant rewritten to its canonical name.
PRODUCT_ALIASES = {"PABX Virtual ": "PABX Virtual"}

# Billing period names and their length in months; any other name is 1 month.
BILLING_MONTHS = {"Trienal": 36, "Anual": 12, "Semestral": 6, "Trimestral": 3}

# Extract header names, in file order, and the column each one maps to.
EXTRACT_HEADER = {
    "cd_ChaveCliente": "customer_id",
    "Provisioning": "subscription_id",
    "Servico": "product",
    "Status": "status",
    "nr_PrecoMensal": "monthly_price",
    "Instalacao": "installed_at",
    "Data_Desativacao": "deactivated_at",
    "Data_Fim": "ended_at",
    "dt_Reativacao": "reactivated_at",
    "Primeiro_Servico_LW": "first_service_at",
    "Periodicidade": "billing_period",
}

# Field texts that the extract reader treats as a missing value.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

DATE_COLUMNS = ("installed_at", "deactivated_at", "ended_at", "reactivated_at", "first_service_at")


@dataclass(frozen=True)
class RecommenderConfig:
    """Parameters of one recommender deployment."""

    active_statuses: tuple = ACTIVE_STATUSES
    excluded_products: tuple = EXCLUDED_PRODUCTS
    product_aliases: dict = field(default_factory=lambda: dict(PRODUCT_ALIASES))
    billing_months: dict = field(default_factory=lambda: dict(BILLING_MONTHS))
    date_format: str = "yyyy-MM-dd"
    # Purchases kept per customer, earliest first.
    history_slots: int = 11
    # Products of the history that form the serving key.
    serving_prefix: int = 10
    # History levels the matrix is trained on: a level-L key has L-1 products.
    min_level: int = 2
    max_level: int = 11
    # Filler shown in empty slots of the legacy wide history.
    end_marker: str = "fim"

    @property
    def levels(self) -> range:
        return range(self.min_level, self.max_level + 1)


DEFAULT_CONFIG = RecommenderConfig()
