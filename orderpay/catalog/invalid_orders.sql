-- Order rows breaking validity rules, with every broken rule in rule order.
WITH r AS (
SELECT *, list_concat(
  CASE WHEN id_pedido IS NULL THEN ['missing_id'] ELSE []::VARCHAR[] END,
  CASE WHEN uf IS NULL OR uf NOT IN ('AC', 'AL', 'AP', 'AM', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MT', 'MS', 'MG', 'PA', 'PB', 'PR', 'PE', 'PI', 'RJ', 'RN', 'RS', 'RO', 'RR', 'SC', 'SP', 'SE', 'TO') THEN ['bad_uf'] ELSE []::VARCHAR[] END,
  CASE WHEN valor_unitario IS NULL OR valor_unitario <= 0 THEN ['bad_price'] ELSE []::VARCHAR[] END,
  CASE WHEN quantidade IS NULL OR quantidade <= 0 THEN ['bad_quantity'] ELSE []::VARCHAR[] END,
  CASE WHEN data_criacao IS NULL THEN ['missing_time'] ELSE []::VARCHAR[] END,
  CASE WHEN id_cliente IS NULL THEN ['missing_customer'] ELSE []::VARCHAR[] END
) AS reasons
FROM pedidos
)
SELECT * FROM r WHERE len(reasons) > 0
