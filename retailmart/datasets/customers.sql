WITH named AS (
    SELECT own.*, parent.rclis AS parent_name, seller.rclis AS seller_name
    FROM clean_parties own
    LEFT JOIN clean_parties parent ON parent.tenant = own.tenant AND parent.iclis = own.contaprinc
    LEFT JOIN clean_parties seller ON seller.tenant = own.tenant AND seller.iclis = own.contavens
)
SELECT
    tenant, contaprinc AS Cod_Conta_Principal, coalesce(parent_name, rclis) AS Conta_Principal,
    grupos AS Grupo, iclis AS Cod_Cliente, rclis AS Nome, sexos AS Sexo, estcivils AS Estado_Civil,
    cpfs AS CPF, nascs::DATE AS Data_Nascimento, (2025 - year(nascs))::INTEGER AS Idade,
    dtcasas::DATE AS Data_Casamento, (2025 - year(dtcasas))::INTEGER AS Idade_Casamento,
    contavens AS Cod_Vend, seller_name AS Consultora, ddds AS DDD, faxs AS Cel, tel1s AS Tel1,
    tel2s AS Tel2, tel3s AS Tel3, lower(emails) AS Email, conjuges AS Conjuge,
    cpfcs AS CPF_Conjuge, ceps AS CEP, endes AS Endereco, nums AS Numero, compls AS Complemento,
    bairs AS Bairro, cidas AS Cidade, estas AS Estado, paises AS Pais, fpubls AS VIP,
    ultcomps::DATE AS Ultima_Compra, dataincs::DATE AS Data_Inclusao,
    (2025 - year(dataincs))::INTEGER AS Anos_Marca, dtalts::DATE AS Data_Alteracao, ctelems,
    if(inativas = 0, 'Ativo', 'Inativo') AS Status,
    day(nascs)::INTEGER AS Dia_Nascimento, month(nascs)::INTEGER AS Mes_Nascimento
FROM named
