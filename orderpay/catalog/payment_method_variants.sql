-- Raw payment-method spellings, the canonical method they fold to, and their payments.
SELECT forma_pagamento,
       translate(upper(trim(forma_pagamento)), 'ÁÀÂÃÉÊÍÓÔÕÚÜÇ', 'AAAAEEIOOOUUC') AS method_key,
       count(*) AS payments
FROM pagamentos GROUP BY forma_pagamento
