-- The 17 headers of a ledger export, in the order the ERP system writes them.
SELECT [
    'Nr_dok', 'Typ_dok', 'Data_dok', 'Data_ks', 'Konto_Wn', 'Konto_Ma', 'Kwota', 'Waluta', 'Kwota_PLN', 'Kurs',
    'Opis', 'Podmiot', 'NIP', 'Nr_faktury', 'Okres_ks', 'Użytkownik', 'Data_wpisu'
] AS expected
