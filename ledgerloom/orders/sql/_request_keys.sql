(SELECT level, holds, unnest(string_split(keys, ' ')) AS json_key FROM (VALUES
    ('header', 'ignored', 'importSetNo'),
    ('header', 'required number', 'customerId salesLocationId shipToId'),
    ('header', 'number', 'sourceLocationId carrierId'),
    ('header', 'date', 'orderDate requiredDate quoteExpirationDate promiseDate'),
    ('header', '1', 'quote approved willCall rmaFlag captureUsageDefault allocate applyBuilderAllowanceFlag'),
    ('header', '2', 'terms'),
    ('header', '8', 'companyId class1 class2 class3 class4 class5'),
    ('header', '10', 'shipToZipCode'),
    ('header', '16', 'contactId packingBasis'),
    ('header', '20', 'termsDesc shipToPhone'),
    ('header', '30', 'taker freightCode'),
    ('header', '40', 'jobName thirdPartyBillingFlagDesc setInvoiceExchangeRateSourceDesc'),
    ('header', '50', 'customerName customerPoNumber contactName shipToName shipToAddress1 shipToAddress2 shipToCity'),
    ('header', '50', 'shipToState shipToCountry carrierName'),
    ('header', '255', 'route deliveryInstructions contractNumber invoiceBatchNumber shipToEmailAddress currencyId'),
    ('line', 'ignored', 'importSetNo lineNo contractBinId'),
    ('line', 'required number', 'unitQuantity'),
    ('line', 'number', 'sourceLocationId shipLocationId supplierId allocationQty'),
    ('line', 'date', 'requiredDate expediteDate promiseDate'),
    ('line', '1', 'willCall taxItem okToInterchange disposition scheduled manualPriceOverride commissionCostEdited'),
    ('line', '1', 'otherCostEdited captureUsage'),
    ('line', '8', 'unitOfMeasure productGroupId pricingUnit tagAndHoldClassId contractNo'),
    ('line', '40', 'itemId'),
    ('line', '50', 'supplierName'),
    ('line', '255', 'unitPrice extendedDescription commissionCost otherCost poCost')) known(level, holds, keys))
