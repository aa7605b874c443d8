-- uses: ranked_fallback
SELECT id_props, freq FROM ranked_fallback
