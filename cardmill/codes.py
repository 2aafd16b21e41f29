"""Business codes and calendar constants shared by all jobs."""

from datetime import date, time

# Default business date for Python callers. The command line always requires an explicit run date.
DEFAULT_RUN_DATE = date(2023, 6, 15)

# Start time of the daily jobs and lookback window of the customer feed.
DAILY_RUN_TIME = time(12, 35)
FEED_LOOKBACK_DAYS = 2

# The billing cycle closes and the invoice is issued this many days before the due date.
CYCLE_CLOSE_DAYS = 10

# Status and flag values in the source tables. Comparisons are exact and case-sensitive.
APPROVED = "A"
ACTIVE = "A"
YES = "S"
CARD_ACTIVE = "ATIVO"
ACCOUNT_CLOSED = "ENCERRADA"
COMPANY = "J"

# Insurance: active enrolment statuses, product codes and form field codes.
ACTIVE_ENROLMENT_STATUSES = ("ATIVA", "PENDENTE_CONFIRMACAO_PROVEDOR", "INCONSISTENTE")
INSURANCE_PRODUCTS = (1, 2, 3, 4, 5)
INVOICE_PROTECTION_PRODUCTS = (1, 2)
DENTAL_PRODUCT = 3
HOLDER_TAX_ID_FIELD = "contratante.dadosPessoais.cpf"
PREMIUM_FIELD = "plano.valorPremio"
SALES_CHANNEL_FIELD = "venda.canal"

# Sentinel value entered when the birth date is unknown.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)
