-- uses: homes = valuation_messages, home_values
SELECT request_id AS event_id, chat_id, value_ars, value_usd,
    coalesce(format('El valor estimado de tu propiedad es {:,} ARS ({:,} USD)', value_ars, value_usd),
        'No se pudo estimar el valor de tu propiedad ya que no se encontraron propiedades similares.') AS reply
FROM homes JOIN home_values USING (request_id)
