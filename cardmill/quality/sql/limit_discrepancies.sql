SELECT DISTINCT id_conta, vl_limite AS vlr_absoluto_limite, vl_devedor_contabil AS vlr_limite_utilizado,
       disponivel_rotativo AS vlr_limite_disponivel,
       (vl_limite::DECIMAL(20, 4) - vl_devedor_contabil - disponivel_rotativo)::DECIMAL(20, 4) AS gap
FROM credit_limits
WHERE abs(gap) >= 0.01
