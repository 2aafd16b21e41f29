WITH filled AS (
    SELECT a.id_conta,
           [coalesce(l.vl_limite, a.vl_limite), coalesce(vl_devedor_contabil, 0), coalesce(disponivel_rotativo, 0)]
               ::DECIMAL(28, 4)[] AS amounts
    FROM (SELECT DISTINCT * FROM accounts) a LEFT JOIN credit_limits l USING (id_conta)
), rounded AS (
    -- A half after an even cent is cut off, and everything else goes to the nearest cent.
    SELECT id_conta,
           [CASE WHEN abs(x) % 0.02 = 0.005 THEN x - sign(x) * 0.005 ELSE round(x, 2) END FOR x IN amounts]
               ::DECIMAL(18, 2)[] AS cents
    FROM filled
)
SELECT DISTINCT id_conta, cents[1] AS vlr_absoluto_limite, cents[2] AS vlr_limite_utilizado,
       cents[3] AS vlr_limite_disponivel
FROM rounded
