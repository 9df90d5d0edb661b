"""Fixed schemas of the two feeds and of the report.

Column names follow the feeds' own (Portuguese) field names, because they are
the interface of the files we read and of the tables we write.
"""

ORDER_COLUMNS = (
    "id_pedido",
    "produto",
    "valor_unitario",
    "quantidade",
    "data_criacao",
    "uf",
    "id_cliente",
)

ORDERS_DDL = (
    "id_pedido STRING, produto STRING, valor_unitario DECIMAL(12,2), "
    "quantidade BIGINT, data_criacao TIMESTAMP, uf STRING, id_cliente BIGINT"
)

PAYMENT_COLUMNS = (
    "id_pedido",
    "forma_pagamento",
    "valor_pagamento",
    "status",
    "data_processamento",
    "avaliacao_fraude",
)

FRAUD_COLUMNS = ("status_fraude", "score_fraude")

PAYMENTS_DDL = (
    "id_pedido STRING, forma_pagamento STRING, valor_pagamento DECIMAL(12,2), "
    "status BOOLEAN, data_processamento TIMESTAMP, "
    "avaliacao_fraude STRUCT<status_fraude: BOOLEAN, score_fraude: DOUBLE>"
)

REPORT_COLUMNS = ("id_pedido", "uf", "forma_pagamento", "valor_total", "data_criacao")

REPORT_SORT_KEYS = ("uf", "forma_pagamento", "data_criacao", "id_pedido")

# Header line of every order file, fields separated by ';'.
ORDER_HEADER = "id_pedido;produto;valor_unitario;quantidade;data_criacao;uf;id_cliente"

# The 27 Brazilian federative units, as upper-case two-letter codes.
BRAZIL_STATES = (
    "AC AL AP AM BA CE DF ES GO MA MT MS MG PA PB PR PE PI RJ RN RS RO RR SC SP SE TO"
).split()

# Names of the two landed feeds and the file names each feed uses for a day:
# the feed name, '-', digits or '-', then the feed's suffix.
FEED_FILE_PATTERNS = {
    "pedidos": r"pedidos-[0-9-]*\.csv\.gz",
    "pagamentos": r"pagamentos-[0-9-]*\.json\.gz",
}
