-- The cells of every data record in an acceptable file.
SELECT
    file_id,
    f[p[1]] AS nr_dok,
    f[p[2]] AS typ_dok,
    f[p[3]] AS data_dok,
    f[p[4]] AS data_ks,
    f[p[5]] AS konto_wn,
    f[p[6]] AS konto_ma,
    f[p[7]] AS kwota,
    f[p[8]] AS waluta,
    f[p[9]] AS kwota_pln,
    f[p[10]] AS kurs,
    f[p[11]] AS opis,
    f[p[12]] AS podmiot,
    f[p[13]] AS nip,
    f[p[14]] AS nr_faktury,
    f[p[15]] AS okres_ks,
    f[p[16]] AS uzytkownik,
    f[p[17]] AS data_wpisu
FROM (SELECT file_id, fields AS f FROM ${split_records} WHERE NOT is_header)
JOIN (SELECT file_id, positions AS p FROM ${file_headers} WHERE list_count(positions) = 17) USING (file_id)
